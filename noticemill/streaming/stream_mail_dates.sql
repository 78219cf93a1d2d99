-- uses: load_mail_dates
SELECT file_name, line_no, record_id, mail_date FROM load_mail_dates WHERE line_status = 'ok'
