"""Data quality issues in the sales tables and their impact on the dashboard."""
