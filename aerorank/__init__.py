"""Flight difficulty analytics on Spark.

The package turns raw flight, booking, bag-tag and airport extracts into a
labelled flight-grain feature table, trains a calibrated boosted-tree model
that scores every flight 0-100, and reports daily rankings, exploratory
statistics and consistently difficult destinations with their likely drivers.

Layers:

* ``aerorank.sources``   typed readers, CSV scans and table writers
* ``aerorank.functions`` column expressions (normalising, calendar, ratios)
* ``aerorank.operators`` general DataFrame operators (latest row per key,
  quantile bins, histograms, rolling rates, rank correlation)
* ``aerorank.plans``     the flight layer: ingest, features, reports, model, jobs
* ``aerorank.streaming`` continuous upkeep of the current-flights table
* ``aerorank.queries``   one ``(spark, data_dir) -> DataFrame`` per report
"""

__all__ = ["KEY4", "KEY5"]

from aerorank.columns import KEY4, KEY5
