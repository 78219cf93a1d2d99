-- uses: mailing_extract, materials_upsert
WITH proposed AS (
    SELECT contract_id, pbp, segment_id, state_key, trim(material_id, ' ') AS material_id,
           trim(replacement_id, ' ') AS replacement_id,
           state_key = min(state_key) OVER (PARTITION BY contract_id, pbp, segment_id) AS is_default
    FROM materials_upsert
)
SELECT x.contract_id, x.pbp, x.segment_id, x.material_id AS old_material_id, x.replacement_id AS old_replacement_id,
       m.material_id AS new_material_id, m.replacement_id AS new_replacement_id, count(*) AS member_count
FROM mailing_extract x
LEFT JOIN proposed m
       ON m.contract_id = x.contract_id AND m.pbp = x.pbp AND m.segment_id = x.segment_id
      AND if(x.phy_state = x.county_state, m.state_key = upper(x.county_state_name), m.is_default)
WHERE x.material_id IS DISTINCT FROM m.material_id OR x.replacement_id IS DISTINCT FROM m.replacement_id
GROUP BY ALL
