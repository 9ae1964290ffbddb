"""Sign pending API requests the way each marketplace expects.

Lazada and Redmart: the signed text is the API path followed by every parameter's
key and value in key order; ``sign`` is upper-case hex HMAC-SHA256 under the app
secret. Shopee: the signed text is partner id, path, timestamp and, for shop-level
calls, access token and shop id; ``sign`` is lower-case hex. The clock is the
request's ``sign_at`` column, so signing is deterministic and replayable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.signing import canonical_text, drop_empty, hmac_sha256_hex, merge_params, query_params
from shelfsync.platforms import having

SIGN_COLUMNS = ["request_id", "path", "timestamp", "sign", "signed_params"]
PARTNER_PREFIXES = ("/api/v2/public/", "/api/v2/auth/")


def _auth_override(base, auth_pairs: list[tuple[str, object]]):
    """``base`` with each (key, value) set; pairs whose value is NULL are left out."""
    keys = F.array(*[F.lit(k) for k, _ in auth_pairs])
    vals = F.array(*[v for _, v in auth_pairs])
    auth = F.map_filter(F.map_from_arrays(keys, vals), lambda k, v: v.isNotNull())
    return merge_params(base, auth)


def _request_params():
    return drop_empty(merge_params(query_params("url"), F.coalesce(F.col("params"), F.expr("CAST(map() AS map<string,string>)"))))


def sign_lazada_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lazada-style signatures for pending Lazada and Redmart requests."""
    req = requests.where(F.col("platform").isin(*having(signing="parameters"))).join(
        accounts.select("account", "app_key", "app_secret"), "account", "left")
    rest = F.instr(F.col("url"), "/rest")
    path = F.when(rest > 0, F.substring_index(F.expr("substr(url, instr(url, '/rest') + 5)"), "?", 1)) \
        .otherwise(F.lit("/"))
    ts = F.unix_millis(F.col("sign_at"))
    df = req.withColumn("path", path).withColumn("timestamp", ts)
    params = _auth_override(_request_params(), [
        ("app_key", F.col("app_key")), ("sign_method", F.lit("sha256")),
        ("timestamp", F.col("timestamp").cast("string")), ("access_token", F.col("access_token"))])
    df = df.withColumn("_p", params)
    df = df.withColumn("sign", F.upper(hmac_sha256_hex(F.col("app_secret"), canonical_text(F.col("path"), F.col("_p")))))
    return df.select("request_id", "path", "timestamp", "sign",
                     merge_params(F.col("_p"), F.create_map(F.lit("sign"), F.col("sign"))).alias("signed_params"))


def sign_shopee_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Shopee signatures for pending Shopee requests, partner-level or shop-level."""
    req = requests.where(F.col("platform").isin(*having(signing="shop"))).join(
        accounts.select("account", "partner_id", "shop_id", "app_secret"), "account", "left")
    path = F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    df = req.withColumn("path", path).withColumn("timestamp", F.unix_seconds(F.col("sign_at")))
    partner = F.col("path").startswith(PARTNER_PREFIXES[0]) | F.col("path").startswith(PARTNER_PREFIXES[1])
    pid, sid = F.col("partner_id").cast("string"), F.col("shop_id").cast("string")
    base = F.concat(pid, F.col("path"), F.col("timestamp").cast("string"))
    message = F.when(partner, base).otherwise(F.concat(base, F.col("access_token"), sid))
    df = df.withColumn("_partner", partner).withColumn("sign", hmac_sha256_hex(F.col("app_secret"), message))
    shop_auth = _auth_override(_request_params(), [
        ("partner_id", pid), ("timestamp", F.col("timestamp").cast("string")), ("sign", F.col("sign")),
        ("shop_id", sid), ("access_token", F.col("access_token"))])
    partner_auth = _auth_override(_request_params(), [
        ("partner_id", pid), ("timestamp", F.col("timestamp").cast("string")), ("sign", F.col("sign"))])
    signed = F.when(F.col("sign").isNull(), F.lit(None)).when(F.col("_partner"), partner_auth).otherwise(shop_auth)
    return df.select("request_id", "path", "timestamp", "sign", signed.alias("signed_params"))
