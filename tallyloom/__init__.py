"""tallyloom: declarative census ingestion and reconciliation on Spark.

The package has five layers:

* ``functions`` - column expressions (number cleaning, text normalisation, keys).
* ``sources``   - readers for file datasets, line tables and JSON history folders.
* ``sinks``     - file writers, keyed Parquet tables (upsert, append, overwrite).
* ``operators`` - reusable DataFrame operators (snapshot diff, consistency check,
  current-line reduction, fingerprints, profiling).
* ``plans``     - end-to-end jobs built from the layers above, including the
  JSON dataflow document runner.
* ``streaming`` - Structured Streaming versions of the landing jobs.

Every function takes a caller-owned ``SparkSession`` or ``DataFrame`` and returns a
lazy ``DataFrame``; nothing is collected to the driver except bounded results.
"""

__version__ = "0.1.0"
