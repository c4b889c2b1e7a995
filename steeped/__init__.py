"""steeped: point-of-sale analytics for a tea shop, built on Spark DataFrames.

The library models a shop's menu, orders, order lines, recipes, inventory and
staff as Parquet tables, and offers:

* reports on sales over time, best sellers, ingredient use, stock and staff
  (``steeped.plans.reports``);
* integrity checks that stand in for database constraints
  (``steeped.plans.checks``);
* menu cleaning (``steeped.plans.menu``), reproducible sales generation
  (``steeped.plans.generate``) and all-or-nothing batch loads
  (``steeped.plans.load``);
* streaming ingest and running aggregates (``steeped.streaming``).

Every function takes and returns DataFrames; only ``steeped.sources`` touches
storage.  ``steeped.jobs`` wraps each function as a job of
``(spark, root)``, where ``root`` is a folder of ``<table>.parquet`` inputs.
"""

__version__ = "0.1.0"
