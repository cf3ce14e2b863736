"""ledgerprep: turn labelled payment transactions into model-ready training data on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` and ``Column -> Column``
functions that compose with ``df.transform``:

- ``functions``: column expressions (label normalisation, field text, narrative,
  chat templates, regex tokens).
- ``operators``: table operators (seeded exact ranking, sampling, balancing,
  stratified phase split, label profiles, the training feed).
- ``sources``: readers and writers (tables, headed CSV, raw CSV exports,
  write-once snapshots, versioned corpora, Arrow IPC shards, JSON Lines).
- ``ml``: MLlib classifiers that learn the fraud label and score transactions.
- ``plans``: the jobs a data team runs, built from the pieces above.
- ``streaming``: the same jobs over Structured Streaming sources.
"""

__version__ = "0.1.0"
