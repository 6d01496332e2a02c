"""Data sinks: file outputs in any format and tables with atomic commits."""
