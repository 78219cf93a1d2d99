-- uses: classify_extract
SELECT mem_cod_num, member_id, current_status, if(comment_changed, 'Valid', comments) AS comments, comment_changed
FROM (
    SELECT *, comments = 'Do not report, not enrolled' AND NOT ends_with(member_id, 'XX') AS comment_changed
    FROM classify_extract
)
