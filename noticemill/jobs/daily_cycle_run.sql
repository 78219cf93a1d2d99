-- uses: daily_new_mailing, corrected_error_release, mailing_extract, vendor_records, row_routing
WITH corrected AS (
    SELECT * EXCLUDE (line_id, file_name, line_no, received_at, missing_fields, malformed_fields, outcome)
    FROM corrected_error_release WHERE outcome = 'released'
), written AS (
    SELECT 'new' AS record_kind, * FROM vendor_records SEMI JOIN daily_new_mailing USING (mem_cod_num)
    UNION ALL
    SELECT 'corrected', * FROM corrected
    UNION ALL
    SELECT 'error', * FROM vendor_records
    ANTI JOIN corrected USING (mem_cod_num)
    ANTI JOIN sent_letters USING (mem_cod_num, contract_id, pbp, segment_id)
    WHERE mem_cod_num IN (SELECT mem_cod_num FROM row_routing WHERE route = 'error')
      AND mem_cod_num IN (SELECT mem_cod_num FROM mailing_extract WHERE year(eff_day) = 2025)
)
SELECT mem_cod_num, record_kind,
       format('2026SAR_Mailing_Fulfillment_{}_{}_{}_20251001{}.csv',
              contract_id, pbp, segment_id, if(record_kind = 'error', '_error', '')) AS file_name,
       * EXCLUDE (mem_cod_num, record_kind)
FROM written
