-- uses: mailing_extract, current_enrollment
SELECT x.mem_cod_num, x.member_id, e.status_code, x.current_status,
       x.contract_id, x.pbp, x.segment_id, x.scc_code, x.record_id, x.material_id
FROM mailing_extract x
JOIN current_enrollment e USING (mem_cod_num)
WHERE NOT starts_with(x.pbp, '8') AND e.status_code IN ('1', '2')
