-- uses: dated_members, accepted_enrollments, inclusion_list, mailing_extract
WITH spans AS (
    SELECT * FROM enrollment_spans WHERE coalesce(date_created < TIMESTAMP '2025-09-02', true)
), txns AS (
    SELECT * FROM accepted_enrollments WHERE coalesce(date_created < TIMESTAMP '2025-09-02', true)
), enrolled AS (
    SELECT * FROM dated_members
    WHERE coalesce(date_created < TIMESTAMP '2025-09-02', true) AND src_data_key = '210' AND term_day > DATE '2025-09-02'
    QUALIFY row_number() OVER (
        PARTITION BY mem_cod_num ORDER BY current_eff_date DESC NULLS LAST, enrollment_id DESC) = 1
), spanned AS (
    SELECT e.*, p.span_id, p.start_date AS first_day, p.end_date AS last_day
    FROM enrolled e
    LEFT JOIN spans p
           ON p.span_type = 'PBP' AND p.mem_cod_num = e.mem_cod_num AND p.plan_id = e.plan_id AND p.span_value = e.pbp
    QUALIFY row_number() OVER (
        PARTITION BY e.mem_cod_num ORDER BY p.start_date DESC NULLS LAST, p.end_date DESC NULLS LAST) = 1
), changed AS (
    SELECT e.*, c.span_value AS segc_value, coalesce(c.start_date, e.first_day) AS anchor
    FROM spanned e
    LEFT JOIN spans c
           ON c.span_type = 'SEGC' AND c.mem_cod_num = e.mem_cod_num AND c.plan_id = e.plan_id
          AND c.start_date BETWEEN e.first_day AND e.last_day
    QUALIFY row_number() OVER (PARTITION BY e.mem_cod_num ORDER BY c.start_date DESC, c.span_id DESC) = 1
), evidenced AS (
    SELECT e.*,
           (SELECT d.span_value FROM spans d
            WHERE d.span_type = 'SEGD' AND d.mem_cod_num = e.mem_cod_num AND d.plan_id = e.plan_id
              AND d.start_date = e.anchor
            ORDER BY d.span_id DESC LIMIT 1) AS segd_value,
           (SELECT t.segment_id FROM txns t
            WHERE t.mem_cod_num = e.mem_cod_num AND t.plan_id = e.plan_id AND t.pbp_id = e.pbp
              AND t.effective_date BETWEEN e.first_day AND e.last_day
            ORDER BY t.effective_date DESC, t.txn_id DESC LIMIT 1) AS txn_value,
           (SELECT s.span_value FROM spans s
            WHERE s.span_type = 'SCC' AND s.mem_cod_num = e.mem_cod_num
            ORDER BY s.start_date DESC NULLS LAST, s.span_id DESC LIMIT 1) AS span_scc
    FROM changed e
), earlier AS (
    SELECT * FROM (
        SELECT e.mem_cod_num, e.plan_id AS contract_id, e.pbp,
               coalesce(list_filter(
                   list_transform(if(e.span_id IS NULL, [e.segment_id], [e.segc_value, e.segd_value, e.txn_value]),
                                  lambda value: trim(value, ' ')),
                   lambda value: value <> '')[1], '000') AS segment_id,
               coalesce(e.span_scc, i.scc1) AS scc_code
        FROM evidenced e
        JOIN (SELECT DISTINCT * FROM member_info WHERE src_data_key = '210') i USING (mem_cod_num)
        JOIN member_status USING (status_code)
        JOIN plan_catalog p ON p.plan_id = e.plan_id AND p.pbp_id = e.pbp
    )
    SEMI JOIN inclusion_list USING (contract_id, pbp, segment_id, scc_code)
)
SELECT mem_cod_num,
       CASE WHEN o.pbp IS NULL THEN 'entered' WHEN n.pbp IS NULL THEN 'left' ELSE 'changed' END AS change_kind,
       o.contract_id AS old_contract_id, o.pbp AS old_pbp, o.segment_id AS old_segment_id, o.scc_code AS old_scc_code,
       n.contract_id AS new_contract_id, n.pbp AS new_pbp, n.segment_id AS new_segment_id, n.scc_code AS new_scc_code
FROM earlier o
FULL JOIN mailing_extract n USING (mem_cod_num)
WHERE [o.contract_id, o.pbp, o.segment_id, o.scc_code] IS DISTINCT FROM [n.contract_id, n.pbp, n.segment_id, n.scc_code]
