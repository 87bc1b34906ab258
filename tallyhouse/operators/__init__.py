"""Reusable operators for large or skewed data: joins, ranking and word counts."""
