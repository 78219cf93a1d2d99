-- uses: mailing_extract, vendor_records, row_routing
SELECT mem_cod_num, contract_id, pbp, segment_id, member_id, x.eff_day,
       coalesce(year(x.eff_day) = 2025, false) AS daily_run_sends
FROM vendor_records
JOIN (SELECT mem_cod_num, eff_day FROM mailing_extract) x USING (mem_cod_num)
ANTI JOIN sent_letters USING (mem_cod_num, contract_id, pbp, segment_id)
WHERE mem_cod_num IN (SELECT mem_cod_num FROM row_routing WHERE route = 'mail')
