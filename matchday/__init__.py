"""matchday: football league analytics on Apache Spark.

The package turns saved standings and player feeds into typed tables,
reports league tables, zones, team rates and squads for every league and
season at once, and applies bulk changes to the table of fan accounts.
Every job is a Spark DataFrame plan; Python only declares it.
"""

__all__ = ["session"]
