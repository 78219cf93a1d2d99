-- uses: dated_members, inclusion_list
SELECT m.mem_cod_num, l.contract_id, l.pbp
FROM dated_members m
JOIN inclusion_list l ON l.contract_id = m.plan_id AND l.pbp = m.pbp
WHERE m.src_data_key = '210' AND m.term_day > DATE '2025-10-01' AND year(m.eff_day) = 2025
EXCEPT
SELECT mem_cod_num, contract_id, pbp FROM sent_letters
