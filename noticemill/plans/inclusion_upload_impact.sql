-- uses: load_inclusion_csv, inclusion_list, member_base
SELECT contract_id, pbp, segment_id, scc_code, count(DISTINCT file_name) AS upload_count,
       min(received_at)::DATE AS first_proposed, count(DISTINCT mem_cod_num) AS member_count
FROM load_inclusion_csv
JOIN inbox_lines USING (file_name, line_no)
ANTI JOIN inclusion_list USING (contract_id, pbp, segment_id, scc_code)
LEFT JOIN member_base USING (contract_id, pbp, segment_id, scc_code)
WHERE accepted AND contract_id <> '' AND pbp <> '' AND scc_code <> ''
GROUP BY ALL
