-- uses: dated_members, current_enrollment
SELECT m.mem_cod_num, m.enrollment_id, m.plan_id, m.pbp, m.term_day,
       CASE WHEN m.term_date IS NULL THEN 'no_term' WHEN m.term_day >= DATE '2199-12-31' THEN 'open'
            ELSE 'future_disenrollment' END AS term_kind,
       CASE WHEN e.enrollment_id IS NULL THEN 'added' WHEN e.enrollment_id <> m.enrollment_id THEN 'other_row'
            ELSE 'same' END AS pick_change
FROM dated_members m
LEFT JOIN current_enrollment e USING (mem_cod_num)
WHERE m.src_data_key = '210' AND (m.term_date IS NULL OR m.term_day > DATE '2025-10-01')
QUALIFY row_number() OVER (
    PARTITION BY m.mem_cod_num ORDER BY m.current_eff_date DESC NULLS LAST, m.enrollment_id DESC) = 1
