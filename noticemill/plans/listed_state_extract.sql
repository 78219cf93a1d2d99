-- uses: mailing_extract, clean_inclusion_rows
SELECT *, if(coalesce(trim(phy_state, ' '), '') = '', 'no_state', 'listed') AS state_check
FROM mailing_extract e
WHERE coalesce(trim(phy_state, ' '), '') = '' OR EXISTS (
    SELECT 1 FROM clean_inclusion_rows i
    WHERE i.contract_id = e.contract_id AND i.pbp = e.pbp AND i.segment_id = e.segment_id
      AND i.scc_code = e.scc_code AND i.state_code = trim(e.phy_state, ' '))
