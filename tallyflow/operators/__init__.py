"""Generic DataFrame operators, independent of the population data domain.

Each operator assumes that keys may be heavily skewed and documents how it handles that skew.
"""
