"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.session import new_work_dir


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write the rows below ``path`` and read them back, which cuts the lineage."""
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, links: DataFrame, work: str | None = None) -> DataFrame:
    """(id, component_id) of every id in ``links`` (a, b); the component's smallest id names it.

    Alternating star contraction: every node's larger neighbours, then its smaller ones, are
    re-linked to the smallest neighbour. The number of steps grows with the logarithm of the
    longest chain. Ids without a link have no row; null ends and self links are ignored.
    """
    work = work or new_work_dir(spark, "components")
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("a is not null and b is not null and a <> b").distinct())
    step, before = 0, None
    while True:
        edges = stored(spark, edges, f"{work}/star-{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, step = state, step + 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                 .union(lowest.select("u", F.col("m").alias("v"))).distinct())
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
            .union(edges.select("v", "v").distinct()))
