-- uses: mailing_extract
SELECT mem_cod_num, member_id, first_name, last_name, mail_address1 AS addr1,
       trim(mail_address2 || ' ' || mail_address3, ' ') AS addr2,
       mail_city AS city, mail_state AS state_code, mail_zip AS zip,
       contract_id, pbp, segment_id, plan_name, scc_code,
       if(upper(language_text) IN ('SPA', 'SPANISH'), 'SPANISH', 'ENGLISH') AS language_name,
       alternate_format, county_name, physical_state, plan_state, record_id,
       CASE record_type WHEN 'MA-Only' THEN 'SAR_MA' WHEN 'MAPD' THEN 'SAR_MAPD' WHEN 'DSNP' THEN 'SAR_DSNP'
            ELSE '' END AS record_type,
       material_id, replacement_id
FROM (SELECT mem_cod_num, trim(concat(COLUMNS(* EXCLUDE (mem_cod_num))), ' ') FROM mailing_extract)
