-- uses: demographic_county_extract, mailing_extract
SELECT mem_cod_num,
       CASE WHEN o.pbp IS NULL THEN 'added' WHEN n.pbp IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       o.scc_code AS old_scc_code, n.scc_code AS new_scc_code,
       o.physical_state AS old_physical_state, n.physical_state AS new_physical_state,
       o.material_id AS old_material_id, n.material_id AS new_material_id
FROM demographic_county_extract o
FULL JOIN mailing_extract n USING (mem_cod_num)
WHERE change_kind <> 'changed' OR o.scc_code IS DISTINCT FROM n.scc_code
   OR o.physical_state IS DISTINCT FROM n.physical_state OR o.material_id IS DISTINCT FROM n.material_id
