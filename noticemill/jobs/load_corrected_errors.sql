WITH split AS (
    SELECT DISTINCT line_id, file_name, line_no, received_at,
           CASE WHEN regexp_full_match(chr(9) || line_text, '(\t("([^"]|"")*"|[^"\t][^\t]*|)){22,24}')
                THEN [trim(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), ' ')
                      FOR cell IN regexp_extract_all(chr(9) || line_text, '\t("(?:[^"]|"")*"|[^\t]*)', 1)] END AS c
    FROM correction_lines WHERE line_no > 1
), fields AS (
    SELECT line_id, c[1] AS member_id, c[2] AS first_name, c[3] AS last_name, c[4] AS addr1, c[5] AS addr2,
           c[6] AS city, c[7] AS state_code, c[8] AS zip, c[9] AS contract_id,
           if(regexp_full_match(c[10], '\d{1,2}'), lpad(c[10], 3, '0'), c[10]) AS pbp,
           if(regexp_full_match(c[11], '\d{0,2}'), lpad(c[11], 3, '0'), c[11]) AS segment_id, c[12] AS plan_name,
           if(regexp_full_match(c[13], '\d{1,4}'), lpad(c[13], 5, '0'), c[13]) AS scc_code, c[14] AS language_name,
           c[15] AS alternate_format, c[16] AS county_name, c[17] AS physical_state, c[18] AS plan_state,
           c[19] AS record_id, c[20] AS record_type, c[21] AS material_id, c[22] AS replacement_id
    FROM split
)
SELECT line_id, file_name, line_no, received_at,
       CASE WHEN c IS NULL THEN 'unreadable'
            WHEN '' IN (member_id, first_name, last_name, addr1, city, state_code, zip, contract_id, pbp, plan_name,
                        scc_code, language_name, physical_state, plan_state, record_type, material_id, replacement_id)
            THEN 'incomplete'
            WHEN regexp_full_match(member_id, '[A-Za-z0-9*]+') AND regexp_full_match(zip, '\d{5}(-\d{4})?')
             AND regexp_full_match(contract_id, '[A-Z]\d{4}') AND length(pbp) = 3 AND length(segment_id) = 3
             AND regexp_full_match(scc_code, '\d{5}') AND regexp_full_match(state_code, '[A-Z]{2}')
             AND regexp_full_match(physical_state, '[A-Z]{2}') AND language_name IN ('ENGLISH', 'SPANISH')
             AND record_type IN ('SAR_MA', 'SAR_MAPD', 'SAR_DSNP') THEN 'ok'
            ELSE 'bad_format' END AS line_check,
       fields.* EXCLUDE (line_id)
FROM split JOIN fields USING (line_id)
