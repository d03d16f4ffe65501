"""riskline: transaction risk scoring and fraud analytics on Apache Spark.

The package turns raw card-transaction messages into validated, scored history
and alerts, and reports fraud KPIs over stored history.  Every job is a
DataFrame transformation, so the work runs on the executors and scales with
the cluster.  Entry points that read tables live in :mod:`riskline.plans`.
"""

__all__ = ["config", "session"]
