-- uses: member_base, inclusion_list, material_list
SELECT b.*,
       if(b.phy_state = b.county_state, b.phy_state,
          (SELECT min(c.state_code) FROM county_codes c WHERE upper(c.state_name) = m.state_key)) AS physical_state,
       m.state_name AS plan_state, b.member_id || '_SAR_20251001' AS record_id,
       m.record_type, m.material_id, m.replacement_id
FROM member_base b
SEMI JOIN inclusion_list USING (contract_id, pbp, segment_id, scc_code)
LEFT JOIN material_list m
       ON m.contract_id = b.contract_id AND m.pbp = b.pbp AND m.segment_id = b.segment_id
      AND if(b.phy_state = b.county_state, m.state_key = upper(b.county_state_name), m.is_default)
