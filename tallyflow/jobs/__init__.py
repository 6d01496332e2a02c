"""Population jobs, with one package per subject area.

Functions that take `(spark, data_dir)` read the datasets defined in `tallyflow.sources.datasets` from that directory.
Any output is written to the location given by their remaining arguments, or to a new directory on shared storage.
"""
