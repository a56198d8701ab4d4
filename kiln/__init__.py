"""kiln: data-platform jobs expressed as Spark DataFrame plans.

The package is a set of functions from DataFrames (or paths) to DataFrames:

* ``kiln.functions``  column-expression helpers (text, dates, hashing, JSON)
* ``kiln.operators``  reusable relational building blocks (joins, grouped
  aggregates, ranking, market-basket mining, wide-column replay, log audit)
* ``kiln.sources``    readers and writers (delimited text, whole files,
  message-bus records, JDBC, daily snapshots)
* ``kiln.streaming``  Structured Streaming jobs built on the same operators
* ``kiln.plans``      complete jobs over the platform tables, one function per
  report, each taking ``(spark, data_dir)`` and returning a DataFrame
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers need no installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
