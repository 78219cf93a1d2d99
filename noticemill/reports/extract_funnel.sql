-- uses: current_enrollment, member_base, mailing_extract, row_routing
WITH described AS (
    SELECT * FROM current_enrollment WHERE mem_cod_num IN (SELECT mem_cod_num FROM member_info WHERE src_data_key = '210')
), stages (stage_no, stage_name, member_count) AS (
    SELECT 1, 'all', count(DISTINCT mem_cod_num) FROM members
    UNION ALL SELECT 2, 'source', count(DISTINCT mem_cod_num) FROM members WHERE src_data_key = '210'
    UNION ALL SELECT 3, 'active', count(*) FROM current_enrollment
    UNION ALL SELECT 4, 'demographics', count(*) FROM described
    UNION ALL SELECT 5, 'status', count(*) FROM described JOIN member_status USING (status_code)
    UNION ALL SELECT 6, 'plan', count(*) FROM member_base
    UNION ALL SELECT 7, 'included', count(*) FROM mailing_extract
    UNION ALL SELECT 8, 'reported', count(*) FROM row_routing WHERE route IN ('mail', 'error')
    UNION ALL SELECT 9, 'mailed', count(*) FROM row_routing WHERE route = 'mail'
)
SELECT *, coalesce(lag(member_count) OVER (ORDER BY stage_no) - member_count, 0) AS lost_count
FROM stages
