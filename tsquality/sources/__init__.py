"""Readers and writers: CSV deliveries, snapshots, Parquet tables and database tables."""
