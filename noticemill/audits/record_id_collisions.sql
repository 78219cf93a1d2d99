-- uses: mailing_extract
SELECT record_id, count(*) AS member_count, min(mem_cod_num) AS first_member, max(mem_cod_num) AS last_member,
       count(DISTINCT (contract_id, pbp, segment_id)) AS plan_segment_count
FROM mailing_extract
WHERE record_id IS NOT NULL
GROUP BY record_id
HAVING count(*) > 1
