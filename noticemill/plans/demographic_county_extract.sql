-- uses: member_base, inclusion_list, material_list
SELECT b.* EXCLUDE (span_start, span_end, county_state_name)
           REPLACE (c.scc_code AS scc_code, c.county_name AS county_name, c.state_code AS county_state,
                    i.language_code AS language_text),
       b.phy_state AS physical_state, m.state_name AS plan_state, b.member_id || '_SAR_20251001' AS record_id,
       m.record_type, m.material_id, m.replacement_id
FROM member_base b
JOIN inclusion_list l
  ON l.contract_id = b.contract_id AND l.pbp = b.pbp AND l.segment_id = b.segment_id AND l.scc_code = b.scc1
JOIN (SELECT DISTINCT * FROM member_info WHERE src_data_key = '210') i ON i.mem_cod_num = b.mem_cod_num
LEFT JOIN county_codes c ON c.scc_code = b.scc1
LEFT JOIN material_list m
       ON m.contract_id = b.contract_id AND m.pbp = b.pbp AND m.segment_id = b.segment_id
      AND m.state_key = upper(c.state_name)
