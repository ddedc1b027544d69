"""reelhouse: catalog enrichment, house-price analytics and review ranking on Spark.

The library is a set of DataFrame-in, DataFrame-out functions:

* ``sources``   - declared-schema readers for the feeds and tables, and the
  versioned snapshot store that the loads write to.
* ``functions`` - Column expressions (id formatting, text cleaning, money,
  rating validation, review vocabularies).
* ``operators`` - reusable relational and numerical building blocks (keyed
  inserts and updates, record linkage, running totals, regression,
  classifiers, batched linear solves).
* ``plans``     - the jobs and reports, each a function of a SparkSession and
  the folder that holds the input tables.
* ``streaming`` - the same loads fed by Structured Streaming.
"""

__all__ = ["session"]
