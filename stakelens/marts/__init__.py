"""The nine mart tables that the dashboard reads."""
