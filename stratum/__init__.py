"""stratum: daily market snapshots refined into raw, cleaned and star-schema tables on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators plus the jobs composed from them:

* ``sources``    landed JSON payloads and table I/O (append once per batch, evolving schemas)
* ``functions``  column expressions (tiers, ratios, calendar keys, JSON field typing)
* ``operators``  reusable relational building blocks (latest row per key, shares, series)
* ``plans``      the market jobs: cleaned table, star schema, measures, reports, audits
* ``streaming``  Structured Streaming versions of the loads
"""

__version__ = "0.1.0"
