-- uses: vendor_records, row_routing
SELECT format('2026SAR_Mailing_Fulfillment_{}_{}_{}_20251001_error.csv', v.contract_id, v.pbp, v.segment_id)
           AS file_name,
       v.* EXCLUDE (mem_cod_num), r.comments, r.missing_fields
FROM vendor_records v
JOIN row_routing r ON r.mem_cod_num = v.mem_cod_num AND r.route = 'error'
