"""Data quality checks that compare population counts with each other, other years and reference tables."""
