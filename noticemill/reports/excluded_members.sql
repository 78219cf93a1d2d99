-- uses: member_base, inclusion_list
SELECT mem_cod_num, member_id, contract_id, pbp, segment_id, scc_code,
       CASE WHEN (contract_id, pbp) NOT IN (SELECT (l.contract_id, l.pbp) FROM inclusion_list l) THEN 'plan'
            WHEN (contract_id, pbp, segment_id) NOT IN (SELECT (l.contract_id, l.pbp, l.segment_id) FROM inclusion_list l)
            THEN 'segment'
            WHEN scc_code IS NULL THEN 'no_county'
            ELSE 'county' END AS exclusion_reason
FROM member_base
ANTI JOIN inclusion_list USING (contract_id, pbp, segment_id, scc_code)
