"""grist: everyday data-science jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``grist.sources``   readers and writers with declared schemas;
* ``grist.functions`` column expressions (dates, text, geometry, colour, distributions);
* ``grist.operators`` reusable DataFrame -> DataFrame operators (aggregates, joins,
  series, statistics, machine learning);
* ``grist.plans``     the analyses themselves, one module per data domain;
* ``grist.streaming`` the incremental versions of some analyses.

Importing the package creates no Spark session.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
