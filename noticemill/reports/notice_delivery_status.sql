-- uses: row_routing, load_mail_dates, daily_new_mailing, corrected_error_release
SELECT mem_cod_num, contract_id, pbp, segment_id, route, first_file_date, first_mail_date,
       CASE WHEN first_mail_date IS NOT NULL THEN 'mailed'
            WHEN first_file_date IS NOT NULL THEN 'at_vendor'
            WHEN mem_cod_num IN (SELECT mem_cod_num FROM daily_new_mailing)
              OR mem_cod_num IN (SELECT mem_cod_num FROM corrected_error_release WHERE outcome = 'released')
            THEN 'queued'
            WHEN route = 'mail' THEN 'missed'
            WHEN mem_cod_num IN (SELECT mem_cod_num FROM corrected_error_release) THEN 'correction_held'
            ELSE 'awaiting_correction' END AS notice_status
FROM row_routing
LEFT JOIN (
    SELECT mem_cod_num, contract_id, pbp, segment_id,
           min(file_date) AS first_file_date, min(mail_date) AS first_mail_date
    FROM sent_letters LEFT JOIN load_mail_dates USING (record_id)
    GROUP BY ALL
) USING (mem_cod_num, contract_id, pbp, segment_id)
WHERE route IN ('mail', 'error')
