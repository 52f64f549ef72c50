"""Data quality checks, raw layer audits and PII protection."""
