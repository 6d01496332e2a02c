"""Data sources: input file families and the Parquet datasets in a data folder."""
