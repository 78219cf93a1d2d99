-- uses: summary_report, row_routing
SELECT contract_id, pbp, segment_id, coalesce(member_count, 0) AS due_members, coalesce(sent, 0) AS sent_members,
       due_members - sent_members AS difference, coalesce(unsent, 0) AS due_not_sent
FROM summary_report
FULL JOIN (
    SELECT contract_id, pbp, segment_id, count(DISTINCT mem_cod_num) AS sent FROM sent_letters GROUP BY ALL
) USING (contract_id, pbp, segment_id)
LEFT JOIN (
    SELECT contract_id, pbp, segment_id, count(*) AS unsent
    FROM row_routing
    ANTI JOIN sent_letters USING (mem_cod_num, contract_id, pbp, segment_id)
    WHERE route = 'mail'
    GROUP BY ALL
) USING (contract_id, pbp, segment_id)
