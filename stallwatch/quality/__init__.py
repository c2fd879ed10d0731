"""Data quality checks: input audits, profiling, dropped records and run reconciliation."""
