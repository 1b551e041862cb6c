"""Readers and writers: Parquet tables, landed JSON event files and graph CSV."""
