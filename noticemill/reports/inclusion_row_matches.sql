-- uses: member_base, clean_inclusion_rows
SELECT mem_cod_num, contract_id, pbp, segment_id, scc_code, l.state_code AS listed_state, l.county_name AS listed_county
FROM member_base
JOIN clean_inclusion_rows l USING (contract_id, pbp, segment_id, scc_code)
