WITH profiled (table_name, column_name) AS (
    SELECT 'members', unnest(['member_id', 'plan_id', 'pbp', 'segment_id'])
    UNION ALL SELECT 'member_info', unnest(['first_name', 'last_name', 'language_code', 'scc1'])
    UNION ALL SELECT 'addresses', unnest(['address1', 'city', 'state_code', 'zip'])
), cells AS (
    FROM members UNPIVOT INCLUDE NULLS (cell FOR name IN (member_id, plan_id, pbp, segment_id)) SELECT name, cell
    UNION ALL
    FROM member_info UNPIVOT INCLUDE NULLS (cell FOR name IN (first_name, last_name, language_code, scc1)) SELECT name, cell
    UNION ALL
    FROM addresses UNPIVOT INCLUDE NULLS (cell FOR name IN (address1, city, state_code, zip)) SELECT name, cell
)
SELECT table_name, column_name, count(name) AS row_count, count(name) - count(cell) AS null_count,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
       count(*) FILTER (NOT regexp_full_match(cell, ' *') AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count,
       max(length(cell))::INTEGER AS max_length
FROM profiled
LEFT JOIN cells ON name = column_name
GROUP BY ALL
