"""Which copy of a ping is kept must not depend on the order of the input."""

from __future__ import annotations

import datetime as dt

from sightline.plans import mobile
from sightline.sources import schemas
from sightline.sources.tables import read_raw


def test_copies_that_differ_in_experiments_alone(spark, tiny):
    one = read_raw(spark, tiny, "mobile_core_pings").where("client_id is not null and metadata.document_id is not null").first()
    branches = [None, {"key_value": []}, {"key_value": [{"key": "a", "value": "x"}]}, {"key_value": [{"key": "a", "value": "y"}]}]
    rows = [tuple(one)[:-1] + (branch,) for branch in branches]
    assert isinstance(one["submission_date_s3"], dt.date)
    kept = [
        mobile.dedup_pings(spark.createDataFrame(order, schemas.MOBILE_CORE_PINGS).coalesce(1)).collect()
        for order in (rows, rows[::-1], rows[2:] + rows[:2])
    ]
    assert kept[0] == kept[1] == kept[2] and len(kept[0]) == 1
