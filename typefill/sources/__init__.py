"""Readers and writers: input tables, dumps, CSV, N-Triples exports and stored state."""
