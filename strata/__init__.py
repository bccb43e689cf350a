"""strata: analytics jobs on Spark.

Retail star-schema loading and refresh, movie and launch reporting, profiling,
feature engineering and model evaluation, written as DataFrame operators so
that Catalyst plans them and the work scales out with the cluster.
"""

__all__ = ["session"]
