"""Spark-native real-time shop analytics.

Raw app launch messages and the shop database's change log become deduplicated,
day-partitioned tables; daily and hourly reports, a dashboard refresh and a
document search run over them.  Everything is expressed with the DataFrame and
Structured Streaming APIs so that Catalyst plans it and the work spreads over
the cluster.

Subpackages:

* ``functions``  column expressions: calendars, tokenizers, money parsing.
* ``sources``    readers and writers: the launch topic, the change log,
                 partitioned upsert tables, document collections, topics.
* ``operators``  DataFrame-to-DataFrame steps: launches, activity, change log,
                 revenue, reports, sales, search.
* ``plans``      named queries and batch jobs over a folder of tables.
* ``streaming``  the continuous jobs.
"""

__version__ = "0.1.0"
