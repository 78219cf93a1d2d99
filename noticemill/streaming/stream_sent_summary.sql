SELECT file_date, contract_id, pbp, segment_id,
       count(DISTINCT mem_cod_num) AS member_count, count(DISTINCT record_id) AS record_id_count
FROM sent_letters
GROUP BY ALL
