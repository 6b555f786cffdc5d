"""ledgerflow: change-data-capture and payments reconciliation on Apache Spark.

The library turns at-least-once change events into typed change logs,
current-state tables and versioned account history, reconciles the ledger
against processor settlement files, and guards the results with data-quality,
freshness and break-rate checks.  Every operator is a function from
DataFrames to DataFrames, so Catalyst plans each job as one query.

Subpackages:

* ``functions``  column expressions (time zones, JSON fields, money, keys)
* ``sources``    readers and writers for tables, change files and CSV feeds
* ``operators``  generic building blocks: latest-by-key, merge, SCD2, as-of
                 join, skew handling and data-quality checks
* ``plans``      the payments jobs built from those blocks
* ``streaming``  Structured Streaming versions of the capture path
"""

__version__ = "0.1.0"
