-- uses: mailing_extract
SELECT coalesce(
           if(physical_state <> county_state,
              format('Valid, Physical Address State {}, SCC State {}', physical_state, county_state), NULL),
           'Fallout, no ' || list_extract(
               ['mailing address', 'member ID', 'first name', 'last name', 'mail address city', 'mail address state',
                'mail address zip', 'plan name', 'physical address state'],
               list_position([mail_address1, member_id, first_name, last_name, mail_city, mail_state,
                              mail_zip, plan_name, phy_state], NULL)),
           if(material_id IS NULL, 'BOM, Missing Data', NULL),
           CASE current_status
               WHEN 'Not Enrolled' THEN 'Do not report, not enrolled'
               WHEN 'Pending' THEN CASE
                   WHEN span_start IS NOT NULL OR eff_day IS NULL
                   THEN 'Valid, status pending and effectivedate in future with span'
                   WHEN eff_day < DATE '2025-10-01'
                   THEN 'Do not report, member effective date is in the past, has no span and is considered canceled'
                   ELSE 'Fallout, member status pending with effective date in future with no span' END
               ELSE 'Valid' END) AS comments,
       *
FROM mailing_extract
