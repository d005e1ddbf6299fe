"""Readers for the feed manifest, the zipped feed files, the boundary file and Parquet tables."""
