"""Parquet tables that jobs update in place.

Plain Parquet has no MERGE, and a folder cannot be overwritten while it is read. A table
here is a folder of partitions that never change once written, and of small version files:

``write=<id>/store_id=.../part-*.parquet``   what one change wrote
``_versions/00000012.json``                  the table's schema, and the folder of every partition

A change writes the partitions it touches beside the old ones, once, and then publishes them all
with the rename of one version file. Stopped at any point before that, it leaves the old table as it
was. Readers keep the version they started with, so nothing is deleted here; ``superseded`` names
the folders that a clean-up may remove. One writer per table is assumed, on a file system whose
renames are atomic.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsync.operators.schema_evolution import evolved_schema

BUCKETS = 16


@dataclass(frozen=True)
class Version:
    """What one version file says. ``folders`` maps a partition, as ``a=1/b=2``, to the write that holds it."""

    number: int
    schema: StructType
    partition_by: list[str]
    buckets: int = BUCKETS
    folders: dict[str, str] = field(default_factory=dict)


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the caller created in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _version_files(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _fs(spark, f"{path.rstrip('/')}/_versions")
    if not fs.exists(folder):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(folder) if s.getPath().getName().endswith(".json"))


def _load(spark: SparkSession, file: str) -> Version:
    fs, hpath = _fs(spark, file)
    stream = fs.open(hpath)
    try:
        content = json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
    return Version(**content | {"schema": StructType.fromJson(content["schema"])})


def current(spark: SparkSession, path: str) -> Version | None:
    """The latest published version of a table, or None where there is no table."""
    files = _version_files(spark, path)
    return _load(spark, files[-1]) if files else None


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_version_files(spark, path))


def _publish(spark: SparkSession, path: str, version: Version) -> None:
    fs, draft = _fs(spark, f"{path.rstrip('/')}/_versions/.{uuid.uuid4().hex}")
    _, final = _fs(spark, f"{path.rstrip('/')}/_versions/{version.number:08d}.json")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(vars(version) | {"schema": version.schema.jsonValue()}).encode()))
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another writer has changed {path}")


def _write(spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str]) -> dict[str, str]:
    """Write rows grouped by partition, large partitions as several files; returns the folder of each partition."""
    name = f"write={uuid.uuid4().hex[:12]}"
    rows.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/{name}")
    fs, folder = _fs(spark, f"{path.rstrip('/')}/{name}")
    files, partitions = fs.listFiles(folder, True), set()
    while files.hasNext():
        parent = files.next().getPath().getParent().toString()
        partitions.add(parent.rpartition(f"/{name}")[2].lstrip("/"))
    return {p: name for p in partitions if p}


def _read(spark: SparkSession, path: str, version: Version) -> DataFrame:
    if not version.folders:
        return spark.createDataFrame([], version.schema)
    root = path.rstrip("/")
    return (spark.read.schema(version.schema).option("basePath", root)
            .parquet(*[f"{root}/{name}/{partition}" for partition, name in sorted(version.folders.items())]).select(*version.schema.names))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of a table."""
    version = current(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    return _read(spark, path, version)


def bucket(column: str, buckets: int = BUCKETS):
    """A stable hash bucket of a key column, used as a partition level."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def buckets_for(spark: SparkSession, source: str, partition_bytes: int = 128 << 20) -> int:
    """How many buckets give partitions of about ``partition_bytes`` to a table made from the files at ``source``; 4 at least."""
    fs, hpath = _fs(spark, source)
    return max(4, fs.getContentSummary(hpath).getLength() // partition_bytes) if fs.exists(hpath) else 4


def replace_table(spark: SparkSession, path: str, rows: DataFrame, partition_by: list[str], buckets: int | None = None) -> None:
    """Create a table, or replace all its rows and its schema without reading it."""
    before = current(spark, path)
    version = Version(before.number + 1 if before else 1, rows.schema, partition_by, buckets or (before.buckets if before else BUCKETS))
    _publish(spark, path, replace(version, folders=_write(spark, rows, path, partition_by)))


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Replace exactly the partitions that ``rows`` hold; others are untouched.

    ``rows`` may read the table. A column that the table lacks is added to its schema, NULL in the
    partitions written before; a column whose type differs is an error.
    """
    before = current(spark, path)
    schema = evolved_schema(before.schema, rows.schema)
    folders = before.folders | _write(spark, rows, path, before.partition_by)
    _publish(spark, path, replace(before, number=before.number + 1, schema=schema, folders=folders))


def _folder_values(partition: str) -> tuple[str, ...]:
    """The values in a partition's folder name, as text; NULL and '' both have the default name."""
    return tuple(unquote(level.partition("=")[2]) for level in partition.split("/"))


def neighbours(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """The stored rows of every partition that ``updates`` fall in.

    The version file lists all partitions, so those to read are picked by name, however many they are.
    """
    version = current(spark, path)
    names = [F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit("__HIVE_DEFAULT_PARTITION__")) for c in version.partition_by]
    touched = {tuple(row) for row in updates.select(*names).distinct().collect()}
    return _read(spark, path, replace(version, folders={p: name for p, name in version.folders.items() if _folder_values(p) in touched}))


def upsert_by_key(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], partition_by: list[str]) -> None:
    """Insert or replace the rows of each key in ``updates``; a key must always fall in the same partition."""
    if not exists(spark, path):
        replace_table(spark, path, updates, partition_by)
        return
    updates = updates.persist()  # read several times below; a stream's batch would run its state step each time
    try:
        kept = neighbours(spark, path, updates).join(updates.select(*keys).distinct(), keys, "left_anti")
        replace_partitions(spark, path, kept.unionByName(updates, allowMissingColumns=True))
    finally:
        updates.unpersist()


def superseded(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders of partitions that none of the last ``keep`` versions refers to.

    A clean-up may delete them once no reader uses an older version and no change is under way.
    """
    files = _version_files(spark, path)
    versions = [set(_load(spark, file).folders.items()) for file in files]
    old, live = set().union(*versions[:-keep]), set().union(*versions[-keep:])
    return sorted(f"{path.rstrip('/')}/{name}/{partition}" for partition, name in old - live)


def append_batch(df: DataFrame, path: str, batch_column: str, batch_id) -> None:
    """Write one batch's rows as its own partition of a plain folder, so a replayed batch replaces itself."""
    (df.withColumn(batch_column, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(batch_column).parquet(path))
