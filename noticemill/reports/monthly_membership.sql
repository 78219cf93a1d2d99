SELECT plan_id, span_value AS pbp, month_start, count(DISTINCT mem_cod_num) AS member_count
FROM enrollment_spans
JOIN (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2025-10-01', INTERVAL 1 MONTH))::DATE AS month_start)
  ON month_start BETWEEN start_date AND end_date
WHERE span_type = 'PBP' AND plan_id IS NOT NULL AND span_value IS NOT NULL
GROUP BY ALL
