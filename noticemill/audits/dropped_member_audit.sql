-- uses: current_enrollment
SELECT mem_cod_num, member_id, plan_id, pbp, status_code,
       NOT EXISTS (SELECT 1 FROM member_info i WHERE i.mem_cod_num = e.mem_cod_num AND i.src_data_key = '210')
           AS no_demographics,
       NOT EXISTS (SELECT 1 FROM member_status s WHERE s.status_code = e.status_code) AS no_status,
       NOT EXISTS (SELECT 1 FROM plan_catalog p WHERE p.plan_id = e.plan_id AND p.pbp_id = e.pbp) AS no_plan
FROM current_enrollment e
WHERE no_demographics OR no_status OR no_plan
