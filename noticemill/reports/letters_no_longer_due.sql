-- uses: current_enrollment, member_base, row_routing
SELECT s.*,
       CASE WHEN e.mem_cod_num IS NULL THEN 'not_active'
            WHEN b.mem_cod_num IS NULL THEN 'source_data_missing'
            WHEN b.contract_id <> s.contract_id OR b.pbp <> s.pbp OR b.segment_id <> s.segment_id THEN 'other_plan'
            WHEN r.mem_cod_num IS NULL THEN 'not_listed'
            WHEN r.route = 'withheld' THEN 'withheld' END AS lapse_reason
FROM (
    SELECT mem_cod_num, contract_id, pbp, segment_id, max(file_date) AS last_file_date FROM sent_letters GROUP BY ALL
) s
LEFT JOIN current_enrollment e ON e.mem_cod_num = s.mem_cod_num
LEFT JOIN member_base b ON b.mem_cod_num = s.mem_cod_num
LEFT JOIN row_routing r ON r.mem_cod_num = s.mem_cod_num
WHERE lapse_reason IS NOT NULL
