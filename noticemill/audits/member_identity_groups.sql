WITH RECURSIVE held AS (
    SELECT mem_cod_num, 'card ' || nullif(trim(member_id, ' '), '') AS identifier FROM members
    UNION
    SELECT mem_cod_num, 'hic ' || nullif(trim(hic, ' '), '') FROM enrollment_spans
), reached (mem_cod_num, other) AS (
    SELECT mem_cod_num, mem_cod_num FROM held
    UNION
    SELECT r.mem_cod_num, b.mem_cod_num
    FROM reached r
    JOIN held a ON a.mem_cod_num = r.other
    JOIN held b ON b.identifier = a.identifier
)
SELECT mem_cod_num, min(other) AS person_key, count(DISTINCT other) AS group_size
FROM reached
GROUP BY mem_cod_num
