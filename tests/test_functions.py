"""Column expressions on hand-written rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from sightline.functions import array_mode_last, decode_int64, id_bucket, key_value_get, shard_by_id128, utc_day


def test_id_bucket_known_value(spark):
    df = spark.createDataFrame([("42",), (None,)], "id string")
    got = [r[0] for r in df.select(id_bucket("id")).collect()]
    assert got == [6, None]


def test_decode_int64_edges(spark):
    rows = [(bytes.fromhex("8000000000000000"),), (bytes.fromhex("ffffffffffffffff"),), (bytes.fromhex("0000000000000001"),), (None,)]
    df = spark.createDataFrame(rows, "b binary")
    assert [r[0] for r in df.select(decode_int64("b")).collect()] == [-(2**63), -1, 1, None]


def test_decode_int64_rejects_other_lengths(spark):
    df = spark.createDataFrame([(bytes.fromhex("0102"),)], "b binary")
    with pytest.raises(PySparkException):
        df.select(decode_int64("b")).collect()


def _signed(b: bytes) -> int:
    return int.from_bytes(b, "big", signed=True)


@pytest.mark.parametrize("n", [100, -100, 7, 2**32])
def test_shard_matches_python_integers(spark, n):
    ids = [bytes([0xFF] * 16), bytes(16), bytes(range(16)), bytes([0x80] + [0] * 15), bytes([0x7F] + [0xFF] * 15)]
    df = spark.createDataFrame([(b,) for b in ids], "b binary")
    got = df.select(shard_by_id128("b", n).alias("s"), shard_by_id128("b", n, unsigned=True).alias("u")).collect()
    m = abs(n)
    for b, row in zip(ids, got):
        assert row["s"] == (_signed(b[:8]) * 2**64 + _signed(b[8:])) % m
        assert row["u"] == int.from_bytes(b, "big") % m


def test_shard_reference_example(spark):
    df = spark.createDataFrame([(bytes([0xFF] * 16),)], "b binary")
    row = df.select(shard_by_id128("b", 100).alias("s"), shard_by_id128("b", 100, unsigned=True).alias("u")).first()
    assert (row["s"], row["u"]) == (83, 55)


@pytest.mark.parametrize("n", [0, 2**32 + 1])
def test_shard_count_is_checked(n):
    with pytest.raises(ValueError):
        shard_by_id128("b", n)


def test_key_value_get_first_match(spark):
    rows = [([("a", "1"), ("b", "2"), ("a", "3")],), ([],), (None,)]
    df = spark.createDataFrame(rows, "kv array<struct<key:string,value:string>>")
    got = [tuple(r) for r in df.select(key_value_get("kv", "a"), key_value_get("kv", "z")).collect()]
    assert got == [("1", None), (None, None), (None, None)]


def test_array_mode_last(spark):
    rows = [(["a", "b", "a"],), (["a", "b"],), ([None, None, "x"],), ([],), ([None],)]
    df = spark.createDataFrame(rows, "arr array<string>")
    assert [r[0] for r in df.select(array_mode_last("arr")).collect()] == ["a", "b", "x", None, None]


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(utc_day("ts")).first()[0] == dt.date(2019, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
