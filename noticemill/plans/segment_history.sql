-- uses: span_segc_match, span_transaction_match
SELECT p.span_id, p.mem_cod_num, p.plan_id, p.span_value AS pbp, p.start_date, p.end_date,
       d.span_id AS segd_span_id,
       CASE WHEN trim(c.segc_value, ' ') <> '' THEN trim(c.segc_value, ' ')
            WHEN trim(d.span_value, ' ') <> '' THEN trim(d.span_value, ' ')
            WHEN trim(t.txn_segment, ' ') <> '' THEN trim(t.txn_segment, ' ')
            ELSE '000' END AS segment_id,
       CASE WHEN trim(c.segc_value, ' ') <> '' THEN 'SEGC'
            WHEN trim(d.span_value, ' ') <> '' THEN 'SEGD'
            WHEN trim(t.txn_segment, ' ') <> '' THEN 'TXN'
            ELSE 'DEFAULT' END AS segment_source
FROM (SELECT DISTINCT * FROM enrollment_spans WHERE span_type = 'PBP') p
JOIN span_segc_match c ON c.span_id = p.span_id
JOIN span_transaction_match t ON t.span_id = p.span_id
LEFT JOIN (SELECT * FROM enrollment_spans WHERE span_type = 'SEGD') d
       ON d.mem_cod_num = p.mem_cod_num AND d.plan_id = p.plan_id
      AND d.start_date = coalesce(c.segc_start, p.start_date)
QUALIFY row_number() OVER (PARTITION BY p.span_id ORDER BY d.span_id DESC) = 1
