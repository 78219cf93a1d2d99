-- uses: upload_cells
SELECT file_name, line_no, c IS NOT NULL AS accepted, c[1] AS contract_id,
       if(regexp_full_match(c[2], '\d{1,2}'), lpad(c[2], 3, '0'), c[2]) AS pbp,
       if(regexp_full_match(c[3], '\d{0,2}'), lpad(c[3], 3, '0'), c[3]) AS segment_id,
       c[4] AS state_code, c[5] AS county_name,
       if(regexp_full_match(c[6], '\d{1,4}'), lpad(c[6], 5, '0'), c[6]) AS scc_code
FROM (SELECT *, if(len(cells) = 6, cells, NULL) AS c FROM upload_cells WHERE feed = 'inclusion')
