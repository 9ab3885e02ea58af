"""Market-data screening, order-book rebuilding and position tracking on Spark.

The package is organised by layer:

* ``sources``   typed table loads, payload and feed-frame decoders, table writers
* ``functions`` column expressions shared by the operators (symbols, numbers, time)
* ``operators`` pure ``DataFrame -> DataFrame`` operators (candles, screen, book, trades, positions)
* ``plans``     multi-step jobs that read and write tables (ingest, refresh, selection, follow)
* ``streaming`` Structured Streaming forms of the continuous jobs
* ``jobs``      one function per named job, ``job(spark, data_dir)``, loading tables from a folder
"""

__version__ = "0.1.0"


def _ship_with_udfs() -> None:
    """Serialise this package's functions by value inside pandas UDFs, so executors need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_udfs()
