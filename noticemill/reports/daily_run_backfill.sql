-- uses: dated_members, inclusion_list
SELECT mem_cod_num, plan_id, pbp, min(run_date) AS first_run_date, arg_min(enrollment_id, run_date) AS enrollment_id,
       count(*) AS qualifying_days
FROM (
    SELECT *
    FROM (SELECT *, DATE '2025-09-02' + unnest(range(30))::INTEGER AS run_date FROM dated_members)
    WHERE src_data_key = '210' AND term_day > run_date AND coalesce(date_created < run_date, true)
    QUALIFY row_number() OVER (
        PARTITION BY mem_cod_num, run_date ORDER BY current_eff_date DESC NULLS LAST, enrollment_id DESC) = 1
) p
WHERE (run_date = DATE '2025-09-02' OR year(eff_day) = 2025)
  AND EXISTS (SELECT 1 FROM inclusion_list l WHERE l.contract_id = p.plan_id AND l.pbp = p.pbp)
GROUP BY mem_cod_num, plan_id, pbp
