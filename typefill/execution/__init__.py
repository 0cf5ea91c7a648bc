"""Cluster execution utilities: shared scratch tables, skew-safe joins and parallel writes."""
