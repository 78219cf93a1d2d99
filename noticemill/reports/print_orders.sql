-- uses: mailing_files
SELECT record_type, material_id, replacement_id, language_name, count(*) AS letter_count,
       count(*) FILTER (alternate_format <> '') AS alternate_format_count,
       'PO BOX 77, Tarnavale, QA 01003' AS return_address
FROM mailing_files
GROUP BY record_type, material_id, replacement_id, language_name
