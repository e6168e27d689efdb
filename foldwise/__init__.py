"""foldwise: feature engineering and leakage-safe model validation on Spark.

The package is organised by role:

* ``foldwise.sources``   - declared schemas, table readers and writers, staging.
* ``foldwise.functions`` - ``Column -> Column`` helpers (keys, parsing, calendar, recodes).
* ``foldwise.operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning, joins,
  profiling, panel windows, event history, encoders, folds, metrics, selection, training).
* ``foldwise.plans``     - end-to-end jobs for the four workloads (sales panel, card
  payments, learner activity, graded excerpts), each a function of ``(spark, root)``.
* ``foldwise.streaming`` - Structured Streaming versions of the running aggregates.
"""

__version__ = "0.1.0"
