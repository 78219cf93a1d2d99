"""Jobs that write tables, vendor files and the ledger. Each is safe to rerun or restart after an interruption."""
