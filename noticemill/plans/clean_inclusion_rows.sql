-- The inclusion rows that name a plan and a county, trimmed and padded, repeats included.
SELECT contract_id,
       if(regexp_full_match(pbp, '\d{1,2}'), lpad(pbp, 3, '0'), pbp) AS pbp,
       if(regexp_full_match(segment_id, '\d{0,2}'), lpad(segment_id, 3, '0'), segment_id) AS segment_id,
       if(regexp_full_match(scc_code, '\d{1,4}'), lpad(scc_code, 5, '0'), scc_code) AS scc_code,
       state_code, county_name
FROM (SELECT trim(concat(COLUMNS(*)), ' ') FROM inclusion)
WHERE contract_id <> '' AND pbp <> '' AND scc_code <> ''
