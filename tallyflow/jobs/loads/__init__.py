"""Jobs that load source files into directories and tables."""
