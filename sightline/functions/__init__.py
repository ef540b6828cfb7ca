"""Column expressions built from Spark built-ins; they stay inside whole-stage codegen."""

from sightline.functions.ids import decode_int64, id_bucket, shard_by_id128, utc_day
from sightline.functions.arrays import array_mode_last, key_value_get

__all__ = ["array_mode_last", "decode_int64", "id_bucket", "key_value_get", "shard_by_id128", "utc_day"]
