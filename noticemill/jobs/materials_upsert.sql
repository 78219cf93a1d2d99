-- uses: material_list, load_materials_csv
WITH changes AS (
    SELECT contract_id,
           if(regexp_full_match(pbp, '\d{1,2}'), lpad(pbp, 3, '0'), pbp) AS pbp,
           if(regexp_full_match(segment_id, '\d{0,2}'), lpad(segment_id, 3, '0'), segment_id) AS segment_id,
           upper(state_name) AS state_key, state_name, year_num, record_type, material_id, replacement_id,
           received_at, file_name, line_no
    FROM load_materials_csv
    JOIN inbox_lines USING (file_name, line_no)
    WHERE contract_id <> '' AND pbp <> '' AND state_name <> '' AND material_id <> ''
), winners AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, pbp, segment_id, state_key ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT w.* EXCLUDE (received_at, file_name, line_no),
       if(l.is_default IS NULL, 'inserted', 'updated') AS row_origin, w.file_name AS source_file
FROM winners w
LEFT JOIN material_list l USING (contract_id, pbp, segment_id, state_key)
UNION ALL
SELECT * EXCLUDE (is_default), 'kept', NULL
FROM material_list
ANTI JOIN winners USING (contract_id, pbp, segment_id, state_key)
