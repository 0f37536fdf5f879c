"""Spark jobs that load, enrich and analyse the nodes, validators and stake of a proof-of-stake chain."""

__version__ = "0.1.0"
