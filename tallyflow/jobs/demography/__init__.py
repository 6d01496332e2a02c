"""Demographic analysis of the loaded data: totals, trends, age structure and projections."""
