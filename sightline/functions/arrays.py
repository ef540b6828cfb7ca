"""Array and key/value expressions evaluated with higher-order functions, no Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_value_get(kv_list: Column | str, key: str) -> Column:
    """Value of the first entry of a ``array<struct<key, value>>`` whose key equals ``key``.

    Keys may repeat, so this is not a map lookup; a missing key or an empty or NULL
    list gives NULL.
    """
    arr = F.col(kv_list) if isinstance(kv_list, str) else kv_list
    return F.get(F.filter(arr, lambda e: e["key"] == F.lit(key)), 0)["value"]


def array_mode_last(arr_col: Column | str) -> Column:
    """Most frequent non-NULL element of an array; ties go to the value occurring last.

    An empty, NULL or all-NULL array gives NULL. Work is proportional to
    distinct values times length, which suits per-row arrays of bounded size;
    group-level modes use :func:`sightline.operators.mode.modal_values` instead.
    """
    arr = F.col(arr_col) if isinstance(arr_col, str) else arr_col
    indexed = F.transform(arr, lambda v, i: F.struct(v.alias("v"), i.alias("i")))
    present = F.filter(indexed, lambda s: s["v"].isNotNull())
    distinct_values = F.array_distinct(F.transform(present, lambda s: s["v"]))
    scored = F.transform(
        distinct_values,
        lambda v: F.struct(
            F.size(F.filter(present, lambda s: s["v"] == v)).alias("n"),
            F.array_max(F.transform(F.filter(present, lambda s: s["v"] == v), lambda s: s["i"])).alias("last"),
            v.alias("v"),
        ),
    )
    return F.array_max(scored)["v"]
