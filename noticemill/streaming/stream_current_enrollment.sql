-- uses: current_enrollment
SELECT DISTINCT mem_cod_num, enrollment_id, member_id, plan_id, pbp, segment_id, status_code, current_eff_date, term_date
FROM members
SEMI JOIN current_enrollment USING (enrollment_id)
