"""Data quality audits that catch problems before letters are mailed."""
