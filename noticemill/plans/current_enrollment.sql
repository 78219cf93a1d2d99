-- uses: dated_members
SELECT mem_cod_num, enrollment_id, member_id, plan_id, pbp, segment_id, status_code, eff_day, term_day
FROM dated_members
WHERE src_data_key = '210' AND term_day > DATE '2025-10-01'
QUALIFY row_number() OVER (PARTITION BY mem_cod_num ORDER BY current_eff_date DESC NULLS LAST, enrollment_id DESC) = 1
