SELECT p.span_id, p.mem_cod_num, p.plan_id,
       count(c.span_id) OVER (PARTITION BY p.span_id) AS segc_count,
       c.span_id AS segc_span_id, c.start_date AS segc_start, c.span_value AS segc_value
FROM (SELECT DISTINCT * FROM enrollment_spans WHERE span_type = 'PBP') p
LEFT JOIN (SELECT DISTINCT * FROM enrollment_spans WHERE span_type = 'SEGC') c
       ON c.mem_cod_num = p.mem_cod_num AND c.plan_id = p.plan_id AND c.start_date BETWEEN p.start_date AND p.end_date
QUALIFY row_number() OVER (PARTITION BY p.span_id ORDER BY c.start_date DESC, c.span_id DESC) = 1
