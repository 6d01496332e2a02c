"""Streaming loads that ingest files as they arrive in a directory. Each can be stopped and restarted at any time."""
