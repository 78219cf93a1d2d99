-- The enrollment rows with their two date texts read as days.
SELECT *,
       CASE WHEN regexp_matches(current_eff_date, '^\d{4}-\d\d-\d\d') AND current_eff_date NOT LIKE '0000%'
            THEN try_cast(left(current_eff_date, 10) AS DATE) END AS eff_day,
       CASE WHEN regexp_matches(term_date, '^\d{4}-\d\d-\d\d') AND term_date NOT LIKE '0000%'
            THEN try_cast(left(term_date, 10) AS DATE) END AS term_day
FROM members
