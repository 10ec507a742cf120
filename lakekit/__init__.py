"""lakekit: lakehouse data operations as composable PySpark DataFrame functions.

Subpackages:

* ``sources``   - file, table, JDBC readers and writers.
* ``functions`` - Column-level helpers (scalar, JSON, arrays, masking, UDF registration).
* ``operators`` - DataFrame-to-DataFrame operators (cleaning, joins, aggregation,
  table changes and history, file layout, privacy, ML preparation).
* ``streaming`` - Structured Streaming sources and sinks.
* ``plans``     - end-to-end jobs that bind the operators to a folder of tables.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Functions and classes of this package that run inside tasks (UDFs,
    ``mapInPandas`` closures, push senders) are serialised by value, so
    executors need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
