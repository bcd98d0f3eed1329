"""The data quality layer: validation rules, key checks, reconciliation and anomaly detection."""
