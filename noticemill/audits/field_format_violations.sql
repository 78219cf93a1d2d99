-- uses: vendor_records
SELECT mem_cod_num, field_name, field_value
FROM vendor_records
UNPIVOT (field_value FOR field_name IN (member_id, zip, contract_id, pbp, segment_id, scc_code, state_code, physical_state))
WHERE field_value <> '' AND NOT CASE
    WHEN field_name = 'member_id' THEN regexp_full_match(field_value, '[A-Za-z0-9*]+')
    WHEN field_name = 'zip' THEN regexp_full_match(field_value, '\d{5}|\d{5}-\d{4}')
    WHEN field_name = 'contract_id' THEN regexp_full_match(field_value, '[A-Z]\d{4}')
    WHEN field_name IN ('pbp', 'segment_id') THEN length(field_value) = 3
    WHEN field_name = 'scc_code' THEN regexp_full_match(field_value, '\d{5}')
    ELSE regexp_full_match(field_value, '[A-Z][A-Z]') END
