"""pharos: clinical-trial safety data, from raw landed files to a gated severity classifier, on Spark.

Layers:

* ``sources``    – landing raw CSV/JSON lines and parsing them into typed columns.
* ``functions``  – column expressions (number and date coercion, title case, bins, flags).
* ``operators``  – DataFrame -> DataFrame steps (cleaning, joins, incremental loads, splits, snapshots).
* ``ml``         – feature preparation, the five candidate classifiers, metrics, persistence, scoring.
* ``streaming``  – Structured Streaming variants of the safety ingest.
* ``plans``      – whole jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
