"""sightline: exact and approximate active-user analytics on Spark.

Raw event and telemetry tables become one row per entity and day, a rolling
28-day "last seen" state, and daily, weekly and monthly active-user counts by
dimension, segment and id bucket. Every job is a composition of DataFrame
operators built from Spark built-ins, so Catalyst plans and distributes it.

Layout:

* ``functions``  - column expressions (id buckets, binary id decoding, key/value lookup)
* ``operators``  - generic DataFrame -> DataFrame steps (dedup, modes, rollups, state, counts)
* ``sources``    - declared schemas, typed loading with quarantine, day-partitioned storage
* ``plans``      - the datasets of each product family, built from the operators
* ``jobs``       - runnable entry points that read the raw tables from a folder
* ``streaming``  - Structured Streaming versions of the dedup and daily rollups
"""

__version__ = "0.1.0"
