WITH spans AS (
    SELECT DISTINCT span_id, mem_cod_num, plan_id, span_value AS pbp, start_date, end_date
    FROM enrollment_spans
    WHERE span_type = 'PBP' AND plan_id IS NOT NULL AND span_value IS NOT NULL AND start_date <= end_date
), openings AS (
    SELECT DISTINCT mem_cod_num, plan_id, pbp, start_date
    FROM spans s
    WHERE NOT EXISTS (
        SELECT 1 FROM spans e
        WHERE e.mem_cod_num = s.mem_cod_num AND e.plan_id = s.plan_id AND e.pbp = s.pbp
          AND s.start_date - 1 BETWEEN e.start_date AND e.end_date)
)
SELECT s.mem_cod_num, s.plan_id, s.pbp, o.start_date AS period_start, max(s.end_date) AS period_end,
       count(*) AS span_count
FROM spans s
ASOF JOIN openings o USING (mem_cod_num, plan_id, pbp, start_date)
GROUP BY ALL
