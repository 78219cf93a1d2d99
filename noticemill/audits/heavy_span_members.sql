SELECT mem_cod_num, count(*) AS span_estimate, (SELECT count(*) FROM enrollment_spans) AS total_spans
FROM enrollment_spans
GROUP BY mem_cod_num
HAVING count(*) * 100 >= (SELECT count(*) FROM enrollment_spans)
