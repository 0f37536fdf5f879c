"""Jobs that ingest landed responses, exports and pages into the warehouse. Each is safe to rerun."""
