-- uses: dated_members
WITH leaders (pick_name, mem_cod_num, row_id) AS (
    SELECT 'enrollment', mem_cod_num, enrollment_id
    FROM dated_members
    WHERE src_data_key = '210' AND term_day > DATE '2025-10-01'
    QUALIFY rank() OVER (PARTITION BY mem_cod_num ORDER BY current_eff_date DESC NULLS LAST) = 1
    UNION ALL
    SELECT if(address_use = '1', 'physical_address', 'mailing_address'), mem_cod_num, address_id
    FROM addresses
    WHERE address_use IN ('1', '2')
    QUALIFY rank() OVER (PARTITION BY mem_cod_num, address_use ORDER BY start_date DESC NULLS LAST) = 1
    UNION ALL
    SELECT 'county_span', mem_cod_num, span_id
    FROM enrollment_spans
    WHERE span_type = 'SCC'
    QUALIFY rank() OVER (PARTITION BY mem_cod_num ORDER BY start_date DESC NULLS LAST) = 1
)
SELECT pick_name, mem_cod_num, count(DISTINCT row_id) AS tied_rows, max(row_id) AS chosen_id
FROM leaders
GROUP BY ALL
HAVING tied_rows > 1
