"""Data quality checks: validation of landed input against the store's constraints, and audits of stored data."""
