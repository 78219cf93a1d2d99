-- uses: row_routing
SELECT contract_id, pbp, route, comments, count(*) AS member_count,
       count(*) / sum(count(*)) OVER (PARTITION BY contract_id, pbp) AS plan_share
FROM row_routing
GROUP BY contract_id, pbp, route, comments
