SELECT mem_cod_num, address_use, address_id, src_data_key, address1, address2, address3, city, state_code,
       if(zip_four IS NULL, zip, zip || '-' || zip_four) AS full_zip, start_date
FROM addresses
WHERE address_use IN ('1', '2')
QUALIFY row_number() OVER (
    PARTITION BY mem_cod_num, address_use ORDER BY start_date DESC NULLS LAST, address_id DESC) = 1
