"""HMAC-SHA256 and request-parameter helpers as Spark column expressions.

Spark has no HMAC function, so it is composed from built-ins per RFC 2104:
``H((K ^ opad) || H((K ^ ipad) || m))`` with SHA-256 (block size 64 bytes). Keys longer
than a block are hashed first. Everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64
IPAD, OPAD = 0x36, 0x5C


def _xor_pad(key_hex: Column, pad: int) -> Column:
    """The 64-byte block ``key XOR pad``, from the key's zero-padded hex text."""
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(BLOCK - 1)),
        lambda i: F.lpad(F.hex(F.conv(F.substring(key_hex, i * 2 + 1, 2), 16, 10).cast("int")
                               .bitwiseXOR(F.lit(pad))), 2, "0"))
    return F.unhex(F.array_join(pairs, ""))


def hmac_sha256_hex(key: Column, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of ``message`` under ``key``, both UTF-8 text."""
    kb = F.encode(key, "UTF-8")
    kb = F.when(F.octet_length(kb) > BLOCK, F.unhex(F.sha2(kb, 256))).otherwise(kb)
    key_hex = F.rpad(F.hex(kb), BLOCK * 2, "0")
    inner = F.unhex(F.sha2(F.concat(_xor_pad(key_hex, IPAD), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(_xor_pad(key_hex, OPAD), inner), 256)


def query_params(url: str) -> Column:
    """The query parameters of the URL column ``url`` as a map, URL-decoded.

    A repeated key keeps its last value; a key without ``=`` has the empty value.
    """
    query = f"CASE WHEN instr({url}, '?') > 0 THEN substring_index(substring_index({url}, '#', 1), '?', -1) END"
    entries = (f"filter(transform(filter(split(coalesce({query}, ''), '&'), p -> p <> ''), "
               "p -> named_struct('key', try_url_decode(substring_index(p, '=', 1)), "
               "'value', CASE WHEN instr(p, '=') > 0 THEN try_url_decode(substr(p, instr(p, '=') + 1)) "
               "ELSE '' END)), e -> e.key IS NOT NULL)")
    return F.expr(f"aggregate({entries}, CAST(map() AS map<string,string>), "
                  "(acc, e) -> map_concat(map_filter(acc, (k, v) -> k <> e.key), map(e.key, e.value)))")


def merge_params(base: Column, override: Column) -> Column:
    """``base`` with ``override`` applied: keys of ``override`` replace those of ``base``."""
    kept = F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(override), k))
    return F.map_concat(kept, override)


def drop_empty(params: Column) -> Column:
    return F.map_filter(params, lambda k, v: v.isNotNull() & (v != ""))


def canonical_text(path: Column, params: Column) -> Column:
    """Path, then every key and value in key code-point order, with no separators."""
    entries = F.array_sort(F.map_entries(params))
    return F.concat(path, F.array_join(F.transform(entries, lambda e: F.concat(e["key"], e["value"])), ""))
