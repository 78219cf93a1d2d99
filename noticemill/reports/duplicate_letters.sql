SELECT mem_cod_num, contract_id, pbp, segment_id,
       count(*) AS letter_count, min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM (SELECT DISTINCT mem_cod_num, contract_id, pbp, segment_id, record_id, file_date FROM sent_letters)
GROUP BY ALL
HAVING count(*) > 1
