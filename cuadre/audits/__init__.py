"""Read-only audits that flag data quality issues which silently distort the reports."""
