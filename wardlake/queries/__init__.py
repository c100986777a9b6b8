"""Predefined queries over a snapshot, each a function that takes `(spark, data_dir)`.

A snapshot is a directory of Parquet tables; see `snapshot.Snapshot`. Queries that run jobs use
their own scratch warehouse and never write to the snapshot. Where a query can be expressed in SQL,
`sql/<query>.sql` holds a reference implementation, and the tests compare the two results.
"""
