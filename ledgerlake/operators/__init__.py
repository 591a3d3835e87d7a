"""Reusable table operators: keys, merges, history, relational helpers and quality checks."""
