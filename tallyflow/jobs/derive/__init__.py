"""Declarative derived fields and filters for the population datasets."""
