-- uses: mailing_extract, row_routing
SELECT * FROM (
    SELECT mem_cod_num, coalesce(trim(e.member_id, ' '), '') AS member_id, e.current_status, r.comments, r.route,
           CASE WHEN current_status = 'Not Enrolled' THEN 'Do not report, not enrolled'
                WHEN current_status = 'Pending' AND span_start IS NULL AND eff_day < DATE '2025-10-01'
                THEN 'Do not report, member effective date is in the past, has no span and is considered canceled'
                WHEN current_status = 'Pending' AND span_start IS NULL AND eff_day >= DATE '2025-10-01'
                THEN 'Fallout, member status pending with effective date in future with no span' END AS masked_comment
    FROM mailing_extract e JOIN row_routing r USING (mem_cod_num))
WHERE masked_comment <> comments
