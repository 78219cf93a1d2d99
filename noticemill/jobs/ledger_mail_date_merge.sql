-- uses: load_mail_dates
SELECT record_id, file_date, min(mail_date) AS first_mail_date, max(mail_date) AS last_mail_date,
       count(line_no) AS response_lines
FROM (SELECT record_id, min(file_date) AS file_date FROM sent_letters GROUP BY record_id)
FULL JOIN (SELECT * FROM load_mail_dates WHERE record_id IS NOT NULL) USING (record_id)
GROUP BY ALL
