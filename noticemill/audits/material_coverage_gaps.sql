-- uses: mailing_extract, material_list
SELECT contract_id, pbp, segment_id, county_state, gap_kind, count(*) AS member_count
FROM (
    SELECT *,
           CASE WHEN (contract_id, pbp, segment_id) NOT IN (SELECT (m.contract_id, m.pbp, m.segment_id) FROM material_list m)
                THEN 'no_plan_material'
                WHEN material_id IS NULL THEN 'no_state_material'
                WHEN material_id = '' OR replacement_id = '' OR plan_state = '' THEN 'empty_value'
                WHEN record_type NOT IN ('MA-Only', 'MAPD', 'DSNP') THEN 'unknown_record_type' END AS gap_kind
    FROM mailing_extract
)
WHERE gap_kind IS NOT NULL
GROUP BY ALL
