"""Validate and profile incoming files before downstream use."""
