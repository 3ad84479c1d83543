"""pantry: Spark-native analytics for surplus-food redistribution.

Providers list surplus food, receivers claim it. The package answers the
operational questions about both sides as distributed DataFrame plans:
canned reports, chart feeds, profiling, audits, bulk uploads with
quarantine, batched change requests, streaming counters, sketches, graph
and model jobs. Every public query takes ``(spark, path)`` where ``path`` is
the folder holding the stored tables as Parquet.
"""

__version__ = "0.1.0"
