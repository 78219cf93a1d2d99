-- uses: inclusion_list, member_base
SELECT l.contract_id, l.pbp, l.segment_id, l.scc_code, l.state_code, l.county_name, count(b.mem_cod_num) AS member_count
FROM inclusion_list l
LEFT JOIN member_base b USING (contract_id, pbp, segment_id, scc_code)
GROUP BY ALL
