"""hirestream: job-posting feed processing on Apache Spark.

Landed provider payloads, scraped career-page rows, a seen-key ledger and a stored
posting history are turned into per-run snapshots, a merged history, published
Parquet datasets, digests and run statistics.  Every operator is a function from
DataFrames to a DataFrame; jobs in :mod:`hirestream.plans` compose them over a
folder of tables.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
