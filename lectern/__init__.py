"""lectern: Spark-native analytics for book-review data and phone battery telemetry.

The package is organised by layer:

* ``lectern.sources``   - parse delimited review files and telemetry logs, read tables, write outputs.
* ``lectern.functions`` - column expressions (statistics, array helpers, text and ISBN rules).
* ``lectern.operators`` - DataFrame -> DataFrame building blocks (joins, rankings, correlations).
* ``lectern.plans``     - end-to-end queries over a folder of tables, one function per query.
* ``lectern.streaming`` - Structured Streaming versions of the incremental jobs.

Everything is expressed with the DataFrame API so Catalyst can prune columns, push filters into
the Parquet scans and plan partial aggregation; Python runs only in a few small Arrow-batched
helpers (text normalisation, number formatting, a k-by-k linear solve).
"""

__version__ = "0.1.0"
