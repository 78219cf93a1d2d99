-- The distinct accepted transactions that enroll or reinstate.
SELECT DISTINCT *
FROM enrollment_txns
WHERE trans_status = 5 AND (trans_code = '61' OR (trans_code = '80' AND reply_codes = '287'))
