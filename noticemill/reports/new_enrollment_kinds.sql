-- uses: dated_members, current_enrollment
SELECT e.mem_cod_num, e.plan_id, e.pbp, e.eff_day, p.plan_id AS previous_plan_id, p.pbp AS previous_pbp,
       CASE WHEN p.enrollment_id IS NULL THEN 'new_member'
            WHEN p.plan_id IS NOT DISTINCT FROM e.plan_id AND p.pbp IS NOT DISTINCT FROM e.pbp THEN 'renewal'
            ELSE 'new_enrollment' END AS enrollment_kind
FROM current_enrollment e
LEFT JOIN dated_members p ON p.mem_cod_num = e.mem_cod_num AND p.src_data_key = '210' AND p.eff_day < e.eff_day
WHERE year(e.eff_day) = 2025
QUALIFY row_number() OVER (PARTITION BY e.mem_cod_num ORDER BY p.eff_day DESC, p.enrollment_id DESC) = 1
