"""Readers and writers for input tables, landed feeds and exports, the warehouse and databases."""
