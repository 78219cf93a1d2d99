-- uses: accepted_enrollments
SELECT p.span_id, p.mem_cod_num,
       count(t.txn_id) OVER (PARTITION BY p.span_id) AS txn_count,
       t.txn_id, t.effective_date AS txn_date, t.segment_id AS txn_segment
FROM (SELECT DISTINCT * FROM enrollment_spans WHERE span_type = 'PBP') p
LEFT JOIN accepted_enrollments t
       ON t.mem_cod_num = p.mem_cod_num AND t.plan_id = p.plan_id AND t.pbp_id = p.span_value
      AND t.effective_date BETWEEN p.start_date AND p.end_date
QUALIFY row_number() OVER (PARTITION BY p.span_id ORDER BY t.effective_date DESC, t.txn_id DESC) = 1
