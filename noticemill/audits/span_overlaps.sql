SELECT *, (least(end_date, covered_until) - start_date + 1)::INTEGER AS overlap_days
FROM (
    SELECT span_id, mem_cod_num, start_date, end_date,
           max(end_date) OVER (
               PARTITION BY mem_cod_num ORDER BY start_date, span_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM (SELECT DISTINCT * FROM enrollment_spans WHERE span_type = 'PBP' AND start_date <= end_date)
)
WHERE start_date <= covered_until
