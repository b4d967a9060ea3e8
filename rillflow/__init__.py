"""rillflow: data integration and event metrics on Spark DataFrames.

The library turns JSON event streams into rule-driven counters, gauges and
percentile histograms, loads database extracts into landing partitions,
snapshots and history tables, normalizes database change logs into per-row
change records, and moves rows between databases, files and topics.  Every
operator is a ``DataFrame -> DataFrame`` function, so the same code serves
batch jobs and Structured Streaming micro-batches.

Layout:

* ``functions``  column expressions (typed JSON access, keys, positions)
* ``sources``    readers for Parquet, JSON lines, delimited text, JDBC, topics
* ``sinks``      writers: landing partitions, snapshot swap, stores, topics
* ``operators``  the data work: events, rules, metrics, warehouse, changes
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
