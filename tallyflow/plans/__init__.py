"""Parsing and execution of dataflows declared in JSON."""
