-- uses: load_mail_dates
SELECT DISTINCT member_id, record_id
FROM sent_letters
WHERE record_id NOT IN (SELECT record_id FROM load_mail_dates WHERE line_status = 'ok')
