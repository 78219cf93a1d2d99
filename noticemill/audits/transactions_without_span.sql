-- uses: accepted_enrollments
SELECT t.txn_id, t.mem_cod_num, t.plan_id, t.pbp_id, t.effective_date,
       CASE WHEN t.effective_date IS NULL THEN 'no_date' WHEN count(p.span_id) = 0 THEN 'no_plan_span'
            ELSE 'outside_spans' END AS gap_reason
FROM accepted_enrollments t
LEFT JOIN enrollment_spans p
       ON p.span_type = 'PBP' AND p.mem_cod_num = t.mem_cod_num AND p.plan_id = t.plan_id AND p.span_value = t.pbp_id
GROUP BY t.txn_id, t.mem_cod_num, t.plan_id, t.pbp_id, t.effective_date
HAVING count(*) FILTER (t.effective_date BETWEEN p.start_date AND p.end_date) = 0
