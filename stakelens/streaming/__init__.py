"""Streaming loads whose output is independent of arrival order, batch size and restarts."""
