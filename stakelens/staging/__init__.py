"""Cleaned and enriched views of the stored tables, shared by the dashboard and reports."""
