-- uses: mailing_files, error_files, summary_report, missing_mail_date_report
SELECT file_name, 'mailing' AS file_kind, count(*) AS record_count FROM mailing_files GROUP BY file_name
UNION ALL
SELECT file_name, 'error', count(*) FROM error_files GROUP BY file_name
UNION ALL
SELECT 'MAPD_SAR_Summary_20251001.csv', 'summary', count(*) FROM summary_report
UNION ALL
SELECT 'SAR_MissingMailDate_20251001.csv', 'missing_mail_date', count(*) FROM missing_mail_date_report
