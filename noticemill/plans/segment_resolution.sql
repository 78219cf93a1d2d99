-- uses: segment_history
SELECT mem_cod_num, plan_id, pbp, start_date AS span_start, end_date AS span_end, segment_id, segment_source
FROM segment_history
WHERE plan_id IS NOT NULL AND pbp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY mem_cod_num, plan_id, pbp ORDER BY start_date DESC NULLS LAST, end_date DESC NULLS LAST) = 1
