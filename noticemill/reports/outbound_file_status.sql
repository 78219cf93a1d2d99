-- uses: load_mail_dates
SELECT file_name, file_date, count(*) AS record_count, count(days) AS mailed_count,
       record_count - mailed_count AS missing_count, count(*) FILTER (days < 0) AS early_count,
       sum(days)::DOUBLE / nullif(count(days), 0) AS mean_lag_days, max(days)::INTEGER AS max_lag_days,
       CASE WHEN missing_count = 0 THEN 'complete' WHEN mailed_count = 0 THEN 'unanswered' ELSE 'partial' END
           AS file_status
FROM (
    SELECT DISTINCT s.file_name, s.file_date, s.record_id,
           (SELECT min(m.mail_date) FROM load_mail_dates m WHERE m.record_id = s.record_id) - s.file_date AS days
    FROM sent_letters s
)
GROUP BY file_name, file_date
