"""jobframe: job-market analytics on Apache Spark.

Lands job postings from JSON Lines or CSV exports into a raw store, curates
them (yearly pay, seniority, role category, defaults), reports on remote work,
employers and salaries, and trains models that predict salary from the
posting's description.  Every step is a DataFrame transformation or an MLlib
estimator, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's Python functions to executors by value.

    The few Arrow/pandas steps (alias keys, CSV headers, the neural network's
    gradients) then run on executors that do not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
