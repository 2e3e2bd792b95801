"""Predefined queries with the signature `query(spark, data_dir)` over a snapshot of the turbine tables.

Queries that write use working copies in the shared directory and never modify the snapshot.
Each `*_sql` module provides reference SQL for the matching query module, which tests use to verify results.
"""
