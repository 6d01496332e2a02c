"""Track municipalities across renames, mergers and splits."""
