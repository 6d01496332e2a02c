"""Jobs that export the yearly population data to files."""
