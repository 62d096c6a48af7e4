"""souk: marketplace analytics on Spark.

Every function takes and returns DataFrames, answering a marketplace question
(search, wishlists, messaging, activity, recommendations, rate limits, event
pipelines, table upkeep) for all users and listings at once.

Layout:
  souk.sources    typed readers for stored tables, service logs and the event bus
  souk.functions  column expressions shared by the operators
  souk.operators  DataFrame -> DataFrame operators, one module per domain
  souk.streaming  Structured Streaming versions of the stateful operators
  souk.plans      jobs over a folder of stored tables: read, compose, write
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    Grouped and batch pandas functions (bucket folds, similarity blocks,
    stream state) then reach executors whose Python path lacks this package;
    the workers only need NumPy and pandas.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
