-- uses: classify_extract, vendor_records
SELECT c.mem_cod_num, c.contract_id, c.pbp, c.segment_id, c.comments, v.missing_fields,
       CASE WHEN c.comments LIKE 'Do not report%' THEN 'withheld'
            WHEN c.comments LIKE 'Fallout%' OR c.comments LIKE 'BOM%' OR v.missing_fields <> '' THEN 'error'
            ELSE 'mail' END AS route
FROM classify_extract c
JOIN (
    SELECT mem_cod_num, concat_ws(';',
        if(member_id = '', 'member_id', NULL), if(first_name = '', 'first_name', NULL),
        if(last_name = '', 'last_name', NULL), if(addr1 = '', 'addr1', NULL), if(city = '', 'city', NULL),
        if(state_code = '', 'state_code', NULL), if(zip = '', 'zip', NULL),
        if(contract_id = '', 'contract_id', NULL), if(pbp = '', 'pbp', NULL), if(segment_id = '', 'segment_id', NULL),
        if(plan_name = '', 'plan_name', NULL), if(scc_code = '', 'scc_code', NULL),
        if(language_name = '', 'language_name', NULL), if(physical_state = '', 'physical_state', NULL),
        if(plan_state = '', 'plan_state', NULL), if(record_id = '', 'record_id', NULL),
        if(record_type = '', 'record_type', NULL), if(material_id = '', 'material_id', NULL),
        if(replacement_id = '', 'replacement_id', NULL)) AS missing_fields
    FROM vendor_records
) v USING (mem_cod_num)
