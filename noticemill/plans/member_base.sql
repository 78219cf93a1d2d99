-- uses: current_enrollment, segment_resolution, current_addresses, member_county
SELECT e.mem_cod_num, e.member_id, e.eff_day, e.term_day, s.status_description AS current_status,
       i.first_name, i.last_name, i.oec_county, i.scc1, i.scc2,
       h.address1 AS phy_address1, h.address2 AS phy_address2, h.city AS phy_city,
       h.state_code AS phy_state, h.full_zip AS phy_zip,
       m.address1 AS mail_address1, m.address2 AS mail_address2, m.address3 AS mail_address3, m.city AS mail_city,
       m.state_code AS mail_state, m.full_zip AS mail_zip,
       e.plan_id AS contract_id, e.pbp,
       coalesce(r.segment_id, nullif(trim(e.segment_id, ' '), ''), '000') AS segment_id,
       r.span_start, r.span_end, p.product_name AS plan_name,
       c.scc_code, c.county_name, c.county_state, c.county_state_name,
       coalesce(i.language_code, 'ENG') AS language_text,
       CASE i.accessibility_format
            WHEN 1 THEN 'Braille' WHEN 2 THEN 'Large Print' WHEN 3 THEN 'Audio CD' WHEN 4 THEN 'Data CD'
            ELSE '' END AS alternate_format
FROM current_enrollment e
JOIN (SELECT DISTINCT * FROM member_info WHERE src_data_key = '210') i ON i.mem_cod_num = e.mem_cod_num
JOIN member_status s ON s.status_code = e.status_code
JOIN plan_catalog p ON p.plan_id = e.plan_id AND p.pbp_id = e.pbp
JOIN member_county c ON c.mem_cod_num = e.mem_cod_num
LEFT JOIN segment_resolution r ON r.mem_cod_num = e.mem_cod_num AND r.plan_id = e.plan_id AND r.pbp = e.pbp
LEFT JOIN current_addresses h ON h.mem_cod_num = e.mem_cod_num AND h.address_use = '1' AND h.src_data_key = '210'
LEFT JOIN current_addresses m ON m.mem_cod_num = e.mem_cod_num AND m.address_use = '2' AND m.src_data_key = '210'
