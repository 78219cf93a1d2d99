-- uses: mailing_extract, inclusion_list
SELECT mem_cod_num, phy_state, county_state, l.state_code AS listed_state, physical_state, plan_state,
       coalesce(phy_state <> county_state, true) AS county_mismatch,
       coalesce(phy_state <> l.state_code, true) AS list_mismatch
FROM mailing_extract
JOIN inclusion_list l USING (contract_id, pbp, segment_id, scc_code)
WHERE county_mismatch OR list_mismatch
