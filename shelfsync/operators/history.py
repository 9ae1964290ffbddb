"""Product history from landed observations: stock changes, versions, time travel, drift.

Observations are unified rows with a non-NULL platform_id, in observation order
``(fetched_at, page_no, pos, page_id)`` per key, whatever order they landed in.
"Latest per key" results are grouped ``max_by`` aggregates that combine map-side;
only the order-dependent histories (stock changes, versions) use a window per key,
where one product's observations (one per load of its account) meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions.time import utc_date
from shelfsync.operators.merge import latest_per_key
from shelfsync.operators.products import OBSERVATION_ORDER
from shelfsync.schemas import CATALOG_COLUMNS, CATALOG_KEY

TRACKED = ["product_name", "barcode", "image_url", "stock"]


def _key_window():
    return Window.partitionBy(*CATALOG_KEY).orderBy(*OBSERVATION_ORDER)


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def stock_history(obs: DataFrame) -> DataFrame:
    """Each key's first observation and every observation whose stock differs from the previous."""
    w = _key_window()
    df = obs.withColumn("_rn", F.row_number().over(w)).withColumn("prev_stock", F.lag("stock").over(w))
    changed = (F.col("_rn") == 1) | _differs(F.col("stock"), F.col("prev_stock"))
    return df.where(changed).select(*CATALOG_KEY, "fetched_at", "load_id", "page_id", "pos", "stock", "prev_stock")


def catalog_versions(obs: DataFrame) -> DataFrame:
    """Runs of equal (name, barcode, image, stock) per key, with validity intervals."""
    w = _key_window()
    df = obs.withColumn("_rn", F.row_number().over(w))
    change = F.col("_rn") == 1
    for c in TRACKED:
        change = change | _differs(F.col(c), F.lag(c).over(w))
    df = df.withColumn("_chg", change.cast("int"))
    df = df.withColumn("version_no", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    first = F.min_by(F.struct(*TRACKED, "load_id", "fetched_at"), F.struct(*OBSERVATION_ORDER))
    versions = df.groupBy(*CATALOG_KEY, "version_no").agg(first.alias("_f"), F.count(F.lit(1)).alias("observations"))
    versions = versions.select(*CATALOG_KEY, "version_no", *[F.col(f"_f.{c}").alias(c) for c in TRACKED],
                               F.col("_f.fetched_at").alias("valid_from"), "observations",
                               F.col("_f.load_id").alias("load_id"))
    vw = Window.partitionBy(*CATALOG_KEY).orderBy("version_no")
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(vw))
    return versions.select(*CATALOG_KEY, "version_no", *TRACKED, "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), "observations", "load_id")


AS_OF_VALUES = ["product_name", "barcode", "image_url", "stock", "item_id", "rpc", "load_id", "fetched_at"]


def catalog_as_of(obs: DataFrame, t) -> DataFrame:
    """The catalog rebuilt from observations fetched at or before ``t`` (a timestamp or Column)."""
    t_col = t if isinstance(t, Column) else F.lit(t).cast("timestamp")
    return latest_per_key(obs.where(F.col("fetched_at") <= t_col), CATALOG_KEY, AS_OF_VALUES)


DRIFT_FIELDS = ["product_name", "barcode", "image_url", "stock", "item_id", "rpc"]


def catalog_drift(catalog: DataFrame, obs: DataFrame) -> DataFrame:
    """Keys whose stored row differs from the latest observation, or exist on one side only."""
    latest = latest_per_key(obs, CATALOG_KEY, DRIFT_FIELDS)
    stored = latest_per_key(catalog.withColumn("_one", F.lit(1)), CATALOG_KEY, DRIFT_FIELDS, order=["_one"])
    a = stored.select(*CATALOG_KEY, F.struct(*DRIFT_FIELDS).alias("c"))
    b = latest.select(*CATALOG_KEY, F.struct(*DRIFT_FIELDS).alias("p"))
    j = a.join(b, CATALOG_KEY, "full")
    diffs = F.filter(F.array(*[F.when(_differs(F.col(f"c.{f}"), F.col(f"p.{f}")), F.lit(f)) for f in DRIFT_FIELDS]),
                     lambda x: x.isNotNull())
    kind = (F.when(F.col("p").isNull(), F.lit("catalog_only")).when(F.col("c").isNull(), F.lit("pages_only"))
            .otherwise(F.lit("different")))
    out = j.select(*CATALOG_KEY, kind.alias("kind"),
                   F.when(F.col("c").isNotNull() & F.col("p").isNotNull(), diffs)
                   .otherwise(F.array().cast("array<string>")).alias("changed_fields"))
    return out.where((F.col("kind") != "different") | (F.size("changed_fields") > 0))


def product_loads(runs: DataFrame) -> DataFrame:
    """Successful product loads (not order scans), each with the account's previous and next one."""
    loads = runs.where((F.col("status") == "SUCCESS") & (F.col("job_name") != "order_scan"))
    w = Window.partitionBy("account").orderBy("started_at", "load_id")
    return loads.select("account", "load_id", F.lag("load_id").over(w).alias("prev_load_id"),
                        F.lead("load_id").over(w).alias("next_load_id"))


def catalog_diff_between_loads(per_load: DataFrame, runs: DataFrame) -> DataFrame:
    """Keys added, removed or changed by each successful load against the account's previous one.

    ``per_load`` is ``dedupe_by_key`` output: one row per (load, key). Each row takes part in two
    comparisons, its own load's and the next one's, so it is read once and meets the other there.
    """
    sides = F.array(F.struct("load_id", "prev_load_id", F.lit(True).alias("is_new")),
                    F.struct(F.col("next_load_id").alias("load_id"), F.col("load_id").alias("prev_load_id"), F.lit(False).alias("is_new")))
    rows = per_load.drop("account").join(product_loads(runs), "load_id").select(
        "account", *CATALOG_KEY, F.struct(*TRACKED).alias("v"), F.explode(sides).alias("side")).select("*", "side.*")
    j = rows.where(F.col("load_id").isNotNull() & F.col("prev_load_id").isNotNull()).groupBy(
        "account", "load_id", "prev_load_id", *CATALOG_KEY).agg(
        F.max(F.when(F.col("is_new"), F.col("v"))).alias("c"), F.max(F.when(~F.col("is_new"), F.col("v"))).alias("p"))
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"p.{c}"))
    change = (F.when(F.col("p").isNull(), F.lit("added")).when(F.col("c").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return j.select("account", "load_id", "prev_load_id", *CATALOG_KEY, change.alias("change")).where(
        F.col("change").isNotNull())


def most_updated_products(obs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with most stock changes (ties by store_id, platform_id); a distributed top-k."""
    w = _key_window()
    seen = obs.select(*CATALOG_KEY, ((F.row_number().over(w) > 1) & _differs(F.col("stock"), F.lag("stock").over(w))).alias("changed"))
    counts = seen.groupBy(*CATALOG_KEY).agg(F.count_if("changed").alias("changes"), F.count(F.lit(1)).alias("observations"))
    top = (counts.where(F.col("changes") > 0).orderBy(F.col("changes").desc(), "store_id", "platform_id").limit(k))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("changes").desc(), "store_id", "platform_id")).cast("int"))
    return ranked.select("rank", *CATALOG_KEY, F.col("changes").cast("bigint"), "observations")


def delisted_products(catalog: DataFrame, obs: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """Catalog rows with no observation in the ``days`` before ``as_of`` (a timestamp Column)."""
    seen = obs.where(F.col("fetched_at") <= as_of).groupBy(*CATALOG_KEY).agg(F.max("fetched_at").alias("last_seen"))
    start = as_of - F.expr(f"INTERVAL {int(days)} DAYS")
    out = catalog.join(seen, CATALOG_KEY, "left")
    return out.where(F.col("last_seen").isNull() | (F.col("last_seen") <= start)).select(
        *CATALOG_COLUMNS, "last_seen")


def catalog_growth(obs: DataFrame) -> DataFrame:
    """Per platform and UTC day: products first seen that day, and products last seen that day.

    Each key's first and last sighting come from one grouped aggregate; the daily counts
    from a second. ``last_seen`` on the newest day is not a delisting, only the latest sighting.
    """
    spans = obs.groupBy(*CATALOG_KEY).agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    firsts = spans.select("store_id", utc_date(F.col("first")).alias("day"), F.lit(1).alias("n_new"),
                          F.lit(0).alias("n_last"))
    lasts = spans.select("store_id", utc_date(F.col("last")).alias("day"), F.lit(0).alias("n_new"),
                         F.lit(1).alias("n_last"))
    return firsts.unionByName(lasts).groupBy("store_id", "day").agg(
        F.sum("n_new").cast("bigint").alias("new_products"), F.sum("n_last").cast("bigint").alias("last_seen_products"))


def stock_outage_periods(obs: DataFrame) -> DataFrame:
    """Periods in which a product's observed stock was 0, from the first zero to the next non-zero sighting.

    ``ended_at`` is NULL when the product is still out of stock at its latest sighting;
    a NULL stock neither starts nor ends a period.
    """
    known = obs.where(F.col("stock").isNotNull())
    w = Window.partitionBy(*CATALOG_KEY).orderBy(*OBSERVATION_ORDER)
    df = known.withColumn("_zero", F.col("stock") == 0).withColumn("_prev_zero", F.lag("_zero").over(w))
    df = df.withColumn("_start", F.col("_zero") & ~F.coalesce(F.col("_prev_zero"), F.lit(False)))
    df = df.withColumn("_period", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumn("_next_nonzero", F.when(~F.col("_zero"), F.col("fetched_at")))
    periods = df.where(F.col("_period") > 0).groupBy(*CATALOG_KEY, "_period").agg(
        F.min(F.when(F.col("_zero"), F.col("fetched_at"))).alias("started_at"),
        F.min("_next_nonzero").alias("ended_at"),
        F.count_if(F.col("_zero")).alias("zero_sightings"))
    hours = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(3.6e9)
    return periods.select(*CATALOG_KEY, F.col("_period").cast("int").alias("period_no"), "started_at", "ended_at",
                          hours.alias("hours_out"), "zero_sightings")
