"""Multi-stage pipelines that write their tables in dependency order."""
