-- uses: upload_cells
SELECT file_name, line_no,
       coalesce(cells[1], '') AS year_num, coalesce(cells[2], '') AS record_type,
       coalesce(cells[3], '') AS contract_id, coalesce(cells[4], '') AS pbp, coalesce(cells[5], '') AS segment_id,
       coalesce(cells[6], '') AS state_name, coalesce(cells[7], '') AS material_id,
       coalesce(cells[8], '') AS replacement_id
FROM upload_cells
WHERE feed = 'materials'
