"""sluice: move relational data in and out of Spark and analyse it on the way.

The package is a set of plain functions over DataFrames:

* ``sluice.sources``   - scans of files and databases, parallel and incremental imports
* ``sluice.operators`` - relational operators, rankings, file and table sinks, merges,
  exports and audits
* ``sluice.functions`` - column expressions: string and date helpers, text encodings
* ``sluice.streaming`` - incremental loads as Structured Streaming queries
* ``sluice.plans``     - the store's jobs, each a function of ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
