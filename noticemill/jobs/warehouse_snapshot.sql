SELECT * FROM enrollment_txns
