"""skuline: Spark jobs that turn a scraped product-catalog feed into clean, versioned, checked tables.

Sub-packages:

* ``functions``  - column expressions (cleaning rules, surrogate keys, URL parts, safe math).
* ``operators``  - generic DataFrame operators (deduplication, skew-safe ordered scans,
  type-2 history, reshaping, data-quality checks).
* ``sources``    - CSV feed loads, table publishing and catalog helpers.
* ``plans``      - the catalog's queries, each a function of ``(spark, source_dir)``.
* ``jobs``       - multi-step jobs: daily refresh, restartable history replay, copies and backups.
* ``streaming``  - Structured Streaming versions of the staging, quality and history jobs.
"""

__version__ = "0.1.0"
