-- uses: load_materials_csv
SELECT file_name, count(line_no) AS loaded_rows, count(*) FILTER (year_num <> '') AS rows_with_year,
       count(*) FILTER (is_complete) AS complete_rows,
       count(DISTINCT (contract_id, pbp, segment_id)) FILTER (is_complete) AS plan_segments
FROM (SELECT DISTINCT file_name FROM inbox_lines WHERE feed = 'materials')
LEFT JOIN (
    SELECT *, '' NOT IN (record_type, contract_id, pbp, segment_id, state_name, material_id, replacement_id) AS is_complete
    FROM load_materials_csv
) USING (file_name)
GROUP BY file_name
