"""Data quality audits of the operational tables, the loads and the stored warehouse."""
