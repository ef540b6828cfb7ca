"""Id expressions: stable buckets, 8-byte integer keys and 16-byte id shards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.constants import ID_BUCKETS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_bucket(id_col: Column | str, buckets: int = ID_BUCKETS) -> Column:
    """Stable bucket of a string id: the first 15 hex digits of its MD5, modulo ``buckets``.

    Consumers spread each day's entities over the buckets to estimate confidence
    intervals; totals over buckets do not depend on the hash. NULL ids give NULL.
    """
    digits = F.substring(F.md5(_col(id_col)), 1, 15)
    return F.pmod(F.conv(digits, 16, 10).cast("long"), F.lit(buckets).cast("long"))


def decode_int64(bytes_col: Column | str, name: str = "value") -> Column:
    """An 8-byte big-endian two's-complement binary as a signed ``bigint``.

    NULL stays NULL; any other length fails the query instead of producing a value.
    """
    b = _col(bytes_col)
    return (
        F.when(b.isNull(), F.lit(None).cast("long"))
        .when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{name} is not 8 bytes long: "), F.hex(b))).cast("long"))
    )


def _half_as_decimal(b: Column, start: int, signed: bool) -> Column:
    digits = F.hex(F.substring(b, start, 8))
    return F.conv(digits, 16, -10 if signed else 10).cast("decimal(20,0)")


def shard_by_id128(bytes_col: Column | str, n: int, unsigned: bool = False) -> Column:
    """Shard in ``[0, |n|)`` of a 16-byte id.

    The default form reads both 8-byte halves as signed integers and computes
    ``(hi * 2^64 + lo) mod |n|``; ``unsigned=True`` reads the 16 bytes as one
    unsigned 128-bit integer. Both are exact: the halves are reduced modulo ``n``
    before they are combined, so no intermediate exceeds 2^64.
    """
    m = abs(int(n))
    if m < 1 or m > 2**32:
        raise ValueError(f"shard count must satisfy 1 <= |n| <= 2^32, got {n}")
    b = _col(bytes_col)
    hi = _half_as_decimal(b, 1, not unsigned)
    lo = _half_as_decimal(b, 9, not unsigned)
    modulus = F.lit(m).cast("decimal(20,0)")
    two64 = F.lit((1 << 64) % m).cast("decimal(20,0)")
    value = F.pmod(F.pmod(hi, modulus) * two64 + F.pmod(lo, modulus), modulus).cast("long")
    return (
        F.when(b.isNull(), F.lit(None).cast("long"))
        .when(F.octet_length(b) == 16, value)
        .otherwise(F.raise_error(F.concat(F.lit("id is not 16 bytes long: "), F.hex(b))).cast("long"))
    )


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
