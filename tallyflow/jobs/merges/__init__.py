"""Jobs that update the stored population table and report on the effects of a merge."""
