"""strata: a layered (bronze, silver, gold) sales warehouse on Spark.

The package loads CRM and ERP extracts, cleanses and conforms them with
reusable DataFrame operators, publishes a sales star schema with gap-free
surrogate keys and reports data quality at every layer.  Everything runs as
Spark DataFrame plans built from ``pyspark.sql.functions``; no Python UDF
sits on a hot path.

Sub-packages:

* ``strata.sources``   -- table schemas, raw-table readers, CSV and extract
  parsing, the layered warehouse catalog.
* ``strata.functions`` -- column-level cleansing rules (return ``Column``).
* ``strata.operators`` -- generic relational and dimensional operators
  (deduplication, validity ranges, surrogate keys, size-checked joins).
* ``strata.plans``     -- the sales warehouse itself: silver and gold
  tables, reports, data-quality checks, profiles and load pipelines.
* ``strata.streaming`` -- the same cleansing and reporting rules run as
  Structured Streaming queries.
"""

__version__ = "0.1.0"
