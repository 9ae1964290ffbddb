"""shelfsync: marketplace product-catalog sync and data-quality jobs on Apache Spark.

The package turns landed marketplace API responses (one row per page) into a keyed
product catalog, and reports on paging, freshness, stock history and data quality.
Every job is a DataFrame plan: JSON is inspected with Spark's VARIANT functions,
merges are key-partitioned aggregates, and streams use Structured Streaming.
"""

__version__ = "0.1.0"
