"""basketlab: retail market-basket analytics on Apache Spark.

The package turns invoice lines and point-of-sale lines into reports, baskets,
frequent itemsets, association rules, recommendations, co-purchase graphs and
store models.  Every function takes and returns Spark DataFrames; rows stay on
the cluster and only scalars (counts, thresholds) reach the driver.

Layout:

* ``functions``  column expressions (date parsing, store ids, basket text)
* ``sources``    readers and writers (tables, CSV exports, basket files)
* ``operators``  table operators (baskets, mining, reports, graph, stores, ML)
* ``plans``      end-to-end jobs, each a function of (spark, data_dir)
* ``streaming``  incremental staging and keyed merges of arriving lines
"""

__version__ = "0.1.0"
