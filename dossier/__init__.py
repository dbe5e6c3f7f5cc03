"""dossier: nested customer documents and country screening on Apache Spark.

The library folds flat customer, account and address tables into one nested
document per customer record, adds balance statistics, parses free-text
addresses, screens documents against watch-listed countries and keeps the
result current from streams of account and address changes.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so plans stay inside the JVM and scale with the cluster.
"""

__all__ = ["schemas", "session"]
