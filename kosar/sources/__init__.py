"""Readers and writers: the input tables, CSV exports, dictionaries, models,
trial logs and the prediction log, all as ordinary Parquet tables."""
