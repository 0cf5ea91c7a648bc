"""Iterative graph algorithms. Each iteration runs a join and stages it as a scratch table."""
