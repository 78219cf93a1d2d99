-- uses: current_enrollment, segment_resolution
SELECT mem_cod_num, plan_id, pbp, coalesce(nullif(trim(e.segment_id, ' '), ''), '000') AS own_segment,
       r.segment_id AS resolved_segment, r.segment_source
FROM current_enrollment e
JOIN segment_resolution r USING (mem_cod_num, plan_id, pbp)
WHERE own_segment <> resolved_segment
