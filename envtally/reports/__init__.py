"""Standard reports: SQL views, dashboard panels and load monitoring."""
