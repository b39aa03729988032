"""tillcast: store-sales analytics and forecasting as Spark DataFrame jobs.

Raw inputs (a wide daily sales table, a calendar, weekly shelf prices and JSON
weather envelopes) are staged, joined into an item x store x day fact, turned
into lag and rolling features, and fed to one automatically chosen ARIMA model
per series.  Reports, data-quality checks and loaders sit around that core.

Modules:

* ``tillcast.sources``    reading, landing, registering and storing tables
* ``tillcast.functions``  column helpers shared by the operators
* ``tillcast.operators``  staging, facts, features, reports, quality, forecasting
* ``tillcast.plans``      multi-step flows (published layers, weekly refresh) and
                          one job per query, each taking ``(spark, source_dir)``
* ``tillcast.streaming``  incremental weather loading and merging
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value in Python UDFs.

    The per-series kernels run in Python workers; pickling them by value
    means executors need no copy of the package installed or shipped with
    ``--py-files``.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
