"""Readers and writers: the Parquet tables, CSV exports, SQL files and inbound spend lines."""
