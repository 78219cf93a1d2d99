-- uses: current_enrollment, dropped_member_audit, row_routing
SELECT e.mem_cod_num, e.member_id, e.plan_id AS contract_id, e.pbp,
       CASE WHEN d.no_demographics THEN 'no_demographics' WHEN d.no_status THEN 'no_status'
            WHEN d.no_plan THEN 'no_plan' ELSE coalesce(r.route, 'not_listed') END AS outcome
FROM current_enrollment e
LEFT JOIN dropped_member_audit d USING (mem_cod_num)
LEFT JOIN row_routing r USING (mem_cod_num)
