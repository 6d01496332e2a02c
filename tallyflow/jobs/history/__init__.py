"""Publication history and point-in-time queries over the historical JSON folder and the revision feed."""
