SELECT *, state_key = min(state_key) OVER (PARTITION BY contract_id, pbp, segment_id) AS is_default
FROM (
    SELECT contract_id,
           if(regexp_full_match(pbp, '\d{1,2}'), lpad(pbp, 3, '0'), pbp) AS pbp,
           if(regexp_full_match(segment_id, '\d{0,2}'), lpad(segment_id, 3, '0'), segment_id) AS segment_id,
           upper(state_name) AS state_key, state_name, year_num, record_type, material_id, replacement_id
    FROM (SELECT trim(concat(COLUMNS(*)), ' ') FROM materials)
    WHERE contract_id <> '' AND pbp <> ''
)
QUALIFY row_number() OVER (
    PARTITION BY contract_id, pbp, segment_id, state_key
    ORDER BY material_id, replacement_id, record_type, state_name, year_num) = 1
