-- uses: member_identity_groups, row_routing
SELECT person_key, count(*) AS letter_count, count(DISTINCT (contract_id, pbp, segment_id)) AS plan_segment_count,
       min(mem_cod_num) AS first_member, max(mem_cod_num) AS last_member
FROM row_routing
JOIN member_identity_groups USING (mem_cod_num)
WHERE route = 'mail'
GROUP BY person_key
HAVING count(*) > 1
