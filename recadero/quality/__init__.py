"""Data quality reports on the operational tables and on the warehouse."""
