-- uses: missing_mail_date_report
SELECT member_id, record_id, min(file_date) AS file_date, (DATE '2025-10-01' - min(file_date))::INTEGER AS days_open
FROM sent_letters
JOIN missing_mail_date_report USING (member_id, record_id)
GROUP BY member_id, record_id
