"""stratum: a layered enterprise analytics warehouse built on Spark.

Landed extracts are validated into a raw layer, filtered into staging, merged
into a star schema (customer dimension plus revenue, subscription, cloud-usage
and support facts) and summarised by a catalogue of business views, data-quality
jobs, statistics, machine-learning datasets and text routing jobs.  Every job is
a lazy Spark DataFrame plan over the tables it is given.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "ml", "text"]


def _ship_code_with_tasks() -> None:
    """Serialise this package's functions by value, so Python workers need not import it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
