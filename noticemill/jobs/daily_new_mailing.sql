-- uses: mailing_extract, vendor_records, row_routing
SELECT record_id, mem_cod_num, member_id, contract_id, pbp, segment_id,
       format('2026SAR_Mailing_Fulfillment_{}_{}_{}_20251001.csv', contract_id, pbp, segment_id) AS file_name,
       DATE '2025-10-01' AS file_date
FROM vendor_records
ANTI JOIN sent_letters USING (mem_cod_num, contract_id, pbp, segment_id)
WHERE mem_cod_num IN (SELECT mem_cod_num FROM row_routing WHERE route = 'mail')
  AND mem_cod_num IN (SELECT mem_cod_num FROM mailing_extract WHERE year(eff_day) = 2025)
