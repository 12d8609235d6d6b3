"""oenoml: wine-quality classification and lab-data analytics on Spark.

The package is organised by role:

* ``oenoml.functions``  column expressions shared by every job (keyed hashing,
  Poisson copy counts, timestamp helpers, current-row selection, metrics).
* ``oenoml.sources``    readers for the lab tables, the raw upload lines,
  delimited files and saved-model directories.
* ``oenoml.operators``  DataFrame operators: profiling, balancing, splitting,
  feature preparation, training, tuning and evaluation.
* ``oenoml.plans``      ready-to-run queries and the end-to-end train and
  predict jobs, each a function of ``(spark, data_dir)``.
* ``oenoml.streaming``  Structured Streaming versions of ingest, scoring and
  running aggregates, restartable from their checkpoints.
"""

__version__ = "0.1.0"
