"""Writers for the job outputs: partition-scoped Parquet upserts and full snapshots."""
