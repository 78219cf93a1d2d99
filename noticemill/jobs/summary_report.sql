-- uses: row_routing
SELECT contract_id, pbp, segment_id, count(*) AS member_count
FROM row_routing
WHERE route = 'mail'
GROUP BY ALL
