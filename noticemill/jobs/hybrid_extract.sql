-- uses: mailing_extract
SELECT * REPLACE (if(phy_state = county_state, county_state_name, plan_state) AS plan_state)
FROM mailing_extract
