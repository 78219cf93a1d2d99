SELECT file_name, line_no, received_day, record_id,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text NOT LIKE '0000%'
            THEN try_cast(date_text AS DATE) END AS mail_date,
       CASE WHEN record_id IS NULL THEN 'no_record_id' WHEN date_text = '' THEN 'no_date'
            WHEN mail_date IS NULL THEN 'bad_date' ELSE 'ok' END AS line_status
FROM (
    SELECT DISTINCT file_name, line_no, received_at::DATE AS received_day,
           nullif(trim(split_part(line_text, chr(9), 1), ' '), '') AS record_id,
           trim(split_part(line_text, chr(9), 2), ' ') AS date_text
    FROM inbox_lines
    WHERE feed = 'maildates' AND line_no > 1
)
