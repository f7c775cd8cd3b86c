"""ledgerloom: a wholesale sales warehouse and a source-code audit, built as Spark jobs.

Subpackages:

* ``sources``   - declared schemas, raw table readers, the file-corpus reader and table writers.
* ``functions`` - column expressions: labels, calendar labels, surrogate keys, line amounts, text rules.
* ``operators`` - DataFrame operators: latest-version merge, lookups with sentinel members, hierarchy
  flattening, chain resolution, scalable percent ranks, month grids and sketches.
* ``plans``     - the warehouse models, sales analytics, data checks and the audit jobs built from them.
* ``streaming`` - Structured Streaming versions of the incremental jobs.

Every function takes DataFrames (or a SparkSession and a folder) and returns a lazy DataFrame; only the
writers and the streaming drivers trigger actions.
"""

__version__ = "0.1.0"
