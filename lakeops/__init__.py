"""lakeops: warehouse data operations on stock Apache Spark.

The library covers the daily work of a data team that keeps Parquet tables in a
data lake: creating, loading, mutating and describing tables; moving data through
CSV and JDBC; reporting on permission-check logs; business-day calendars;
reconciling expected mail arrivals; extracting code from project archives;
analysing path inventories; and auditing access by service accounts.

Every operator is a plain function over DataFrames (or over a session and a
table name for writers). Everything runs as Spark jobs: joins, aggregations,
windows and shuffles planned by Catalyst, with Python only inside tasks where
the work needs a Python library (ZIP and XML decoding).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let task-side Python code (archive expansion, XML probes) travel with the
    job, so executors need not have this package installed."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:  # older cloudpickle: executors then import the package
        pass


_ship_by_value()
