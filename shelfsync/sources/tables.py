"""Read the landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsync.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).isDirectory()


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """One landed table under ``root`` read with its declared schema.

    With ``missing_ok`` a table that does not exist reads as an empty DataFrame of the
    same schema instead of raising.
    """
    schema = TABLES[name]
    path = table_path(root, name)
    if missing_ok and not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema=None, missing_ok: bool = False) -> DataFrame:
    """A Parquet table at an explicit path, optionally with a declared schema."""
    if missing_ok and not _exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed pages table, in the splits of its files."""
    return read_table(spark, root, "api_pages")
