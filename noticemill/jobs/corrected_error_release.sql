-- uses: load_corrected_errors, mailing_extract, vendor_records, row_routing, inclusion_list, material_list
WITH records AS (
    SELECT v.*, r.route,
           e.current_status = 'Not Enrolled'
               OR (e.current_status = 'Pending' AND e.span_start IS NULL AND e.eff_day < DATE '2025-10-01') AS withheld,
           e.current_status = 'Pending' AND e.span_start IS NULL AND e.eff_day >= DATE '2025-10-01' AS awaits_span,
           count(*) OVER (PARTITION BY v.contract_id, v.pbp, v.segment_id, v.member_id) AS with_this_card,
           count(*) OVER (PARTITION BY v.contract_id, v.pbp, v.segment_id, v.scc_code,
                                       upper(v.first_name), upper(v.last_name)) AS with_this_name
    FROM vendor_records v JOIN row_routing r USING (mem_cod_num) JOIN mailing_extract e USING (mem_cod_num)
), cards AS (
    SELECT DISTINCT trim(member_id, ' ') AS member_id, mem_cod_num FROM members WHERE member_id IS NOT NULL
), traced AS (
    SELECT l.*,
           CASE WHEN upper(c.first_name) IN ('', upper(l.first_name)) AND upper(c.last_name) IN ('', upper(l.last_name))
                THEN c.mem_cod_num
                WHEN n.member_id = '' OR l.member_id = '' OR l.member_id IN (SELECT member_id FROM cards)
                THEN coalesce(n.mem_cod_num, c.mem_cod_num) END AS mem_cod_num
    FROM load_corrected_errors l
    LEFT JOIN (FROM records WHERE with_this_card = 1 AND member_id <> '') c
           ON c.contract_id = l.contract_id AND c.pbp = l.pbp AND c.segment_id = l.segment_id
          AND c.member_id = l.member_id
    LEFT JOIN (FROM records WHERE with_this_name = 1) n
           ON n.contract_id = l.contract_id AND n.pbp = l.pbp AND n.segment_id = l.segment_id
          AND n.scc_code = l.scc_code
          AND upper(n.first_name) = upper(l.first_name) AND upper(n.last_name) = upper(l.last_name)
), faulted AS (
    SELECT *,
           concat_ws(';',
               if(member_id = '', 'member_id', NULL), if(first_name = '', 'first_name', NULL),
               if(last_name = '', 'last_name', NULL), if(addr1 = '', 'addr1', NULL), if(city = '', 'city', NULL),
               if(state_code = '', 'state_code', NULL), if(zip = '', 'zip', NULL),
               if(contract_id = '', 'contract_id', NULL), if(pbp = '', 'pbp', NULL),
               if(plan_name = '', 'plan_name', NULL), if(scc_code = '', 'scc_code', NULL),
               if(language_name = '', 'language_name', NULL), if(physical_state = '', 'physical_state', NULL),
               if(plan_state = '', 'plan_state', NULL), if(record_type = '', 'record_type', NULL),
               if(material_id = '', 'material_id', NULL), if(replacement_id = '', 'replacement_id', NULL)
           ) AS missing_fields,
           concat_ws(';',
               if(NOT regexp_full_match(member_id, '[A-Za-z0-9*]*'), 'member_id', NULL),
               if(NOT regexp_full_match(state_code, '([A-Z]{2})?'), 'state_code', NULL),
               if(NOT regexp_full_match(zip, '(\d{5}(-\d{4})?)?'), 'zip', NULL),
               if(NOT regexp_full_match(contract_id, '([A-Z]\d{4})?'), 'contract_id', NULL),
               if(length(pbp) NOT IN (0, 3), 'pbp', NULL), if(length(segment_id) <> 3, 'segment_id', NULL),
               if(NOT regexp_full_match(scc_code, '(\d{5})?'), 'scc_code', NULL),
               if(NOT regexp_full_match(physical_state, '([A-Z]{2})?'), 'physical_state', NULL),
               if(language_name NOT IN ('', 'ENGLISH', 'SPANISH'), 'language_name', NULL),
               if(alternate_format NOT IN ('', 'Braille', 'Large Print', 'Audio CD', 'Data CD'),
                  'alternate_format', NULL),
               if(record_type NOT IN ('', 'SAR_MA', 'SAR_MAPD', 'SAR_DSNP'), 'record_type', NULL)
           ) AS malformed_fields
    FROM traced
), judged AS (
    SELECT l.* REPLACE (if(l.member_id = '', '', l.member_id || '_SAR_20251001') AS record_id),
           CASE WHEN line_check = 'unreadable' THEN 'unreadable'
                WHEN l.mem_cod_num IS NULL THEN 'unknown_member'
                WHEN upper(r.first_name) NOT IN ('', upper(l.first_name))
                  OR upper(r.last_name) NOT IN ('', upper(l.last_name))
                  OR (l.member_id NOT IN ('', r.member_id) AND (r.member_id <> '' OR EXISTS (
                          FROM cards c WHERE c.member_id = l.member_id AND c.mem_cod_num <> l.mem_cod_num)))
                THEN 'identity_conflict'
                WHEN r.withheld THEN 'withheld'
                WHEN EXISTS (FROM sent_letters s
                             WHERE s.mem_cod_num = l.mem_cod_num AND s.contract_id = l.contract_id
                               AND s.pbp = l.pbp AND s.segment_id = l.segment_id) THEN 'already_sent'
                WHEN r.route <> 'error' THEN 'not_in_error'
                WHEN missing_fields <> '' THEN 'incomplete'
                WHEN malformed_fields <> '' THEN 'malformed'
                WHEN NOT EXISTS (FROM inclusion_list i
                                 WHERE i.contract_id = l.contract_id AND i.pbp = l.pbp
                                   AND i.segment_id = l.segment_id AND i.scc_code = l.scc_code) THEN 'unlisted_county'
                WHEN NOT EXISTS (FROM material_list m
                                 WHERE m.contract_id = l.contract_id AND m.pbp = l.pbp AND m.segment_id = l.segment_id
                                   AND m.material_id = l.material_id AND m.replacement_id IN ('', l.replacement_id))
                THEN 'unknown_material'
                WHEN r.awaits_span THEN 'awaiting_span' END AS obstacle
    FROM faulted l LEFT JOIN records r ON r.mem_cod_num = l.mem_cod_num
), contenders AS (
    SELECT * EXCLUDE (file_name, line_no) FROM judged WHERE obstacle IS DISTINCT FROM 'identity_conflict'
    QUALIFY obstacle IS NULL AND received_at = max(received_at) OVER (PARTITION BY mem_cod_num)
), contested AS (
    SELECT mem_cod_num FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM contenders) GROUP BY ALL HAVING count(*) > 1
)
SELECT line_id, file_name, line_no, received_at, mem_cod_num,
       * EXCLUDE (line_id, file_name, line_no, received_at, mem_cod_num, line_check, obstacle),
       CASE WHEN obstacle IS NOT NULL THEN obstacle
            WHEN line_id NOT IN (SELECT line_id FROM contenders) THEN 'superseded'
            WHEN mem_cod_num IN (FROM contested) THEN 'conflicting'
            WHEN line_id IN (SELECT max(line_id) FROM contenders GROUP BY mem_cod_num) THEN 'released'
            ELSE 'superseded' END AS outcome
FROM judged
