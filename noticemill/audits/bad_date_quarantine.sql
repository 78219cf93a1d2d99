-- uses: dated_members
SELECT DISTINCT enrollment_id, field_name, mem_cod_num, raw_text,
       CASE WHEN trim(raw_text, ' ') = '' THEN 'blank'
            WHEN regexp_matches(raw_text, '^\d{4}-\d\d-\d\d') THEN 'impossible_date'
            ELSE 'wrong_format' END AS problem
FROM (
    SELECT *, 'current_eff_date' AS field_name, current_eff_date AS raw_text FROM dated_members WHERE eff_day IS NULL
    UNION ALL
    SELECT *, 'term_date', term_date FROM dated_members WHERE term_day IS NULL
)
WHERE raw_text IS NOT NULL
