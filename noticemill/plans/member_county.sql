SELECT i.mem_cod_num, s.span_value AS span_scc, i.scc1, coalesce(s.span_value, i.scc1) AS scc_code,
       c.county_name, c.state_code AS county_state, c.state_name AS county_state_name
FROM (SELECT DISTINCT * FROM member_info WHERE src_data_key = '210') i
LEFT JOIN (
    SELECT * FROM enrollment_spans
    WHERE span_type = 'SCC'
    QUALIFY row_number() OVER (PARTITION BY mem_cod_num ORDER BY start_date DESC NULLS LAST, span_id DESC) = 1
) s ON s.mem_cod_num = i.mem_cod_num
LEFT JOIN county_codes c ON c.scc_code = coalesce(s.span_value, i.scc1)
