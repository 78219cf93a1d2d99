-- uses: load_mail_dates
SELECT m.*, (SELECT min(s.record_id) FROM sent_letters s WHERE upper(s.record_id) = upper(m.record_id))
                AS probable_record_id
FROM (
    SELECT record_id, count(*) AS response_lines, min(file_name) AS first_file, min(mail_date) AS first_mail_date
    FROM load_mail_dates
    ANTI JOIN sent_letters USING (record_id)
    WHERE record_id IS NOT NULL
    GROUP BY record_id
) m
