WITH mailing AS (
    SELECT *, list_transform([address1, city, state_code, zip], lambda part: upper(trim(concat(part), ' '))) AS destination
    FROM addresses
    JOIN (SELECT mem_cod_num, max(file_date) AS last_file_date FROM sent_letters GROUP BY ALL) USING (mem_cod_num)
    WHERE address_use = '2'
), newest AS (
    SELECT * FROM mailing
    QUALIFY row_number() OVER (PARTITION BY mem_cod_num ORDER BY start_date DESC NULLS LAST, address_id DESC) = 1
), written_to AS (
    SELECT * FROM mailing
    WHERE date_created IS NULL OR date_created < last_file_date
    QUALIFY row_number() OVER (PARTITION BY mem_cod_num ORDER BY start_date DESC NULLS LAST, address_id DESC) = 1
)
SELECT mem_cod_num, n.last_file_date, o.address_id AS old_address_id, n.address_id AS new_address_id,
       n.address1, n.city, n.state_code, n.zip
FROM newest n
JOIN written_to o USING (mem_cod_num)
WHERE n.src_data_key = '210' AND n.destination <> o.destination
