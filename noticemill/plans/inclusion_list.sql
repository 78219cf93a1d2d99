-- uses: clean_inclusion_rows
SELECT contract_id, pbp, segment_id, scc_code,
       max(state_code) AS state_code, max(county_name) AS county_name, count(*) AS listed_rows
FROM clean_inclusion_rows
GROUP BY ALL
