-- uses: current_addresses
SELECT mem_cod_num, address_use, c.address_id AS hiding_address_id, c.src_data_key AS hiding_source,
       a.address_id, a.address1, a.city, a.state_code, a.zip, a.start_date
FROM current_addresses c
JOIN addresses a USING (mem_cod_num, address_use)
WHERE c.src_data_key <> '210' AND a.src_data_key = '210'
QUALIFY row_number() OVER (
    PARTITION BY mem_cod_num, address_use ORDER BY a.start_date DESC NULLS LAST, a.address_id DESC) = 1
