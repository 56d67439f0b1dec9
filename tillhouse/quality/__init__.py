"""Data quality: feed validation rules, reports on rows excluded from gold, and gold audits."""
