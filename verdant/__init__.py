"""verdant: rule-driven site maintenance analytics on Spark.

Hourly soil and weather readings are rolled up to local calendar days,
repaired, and checked against declarative JSON threshold rules to decide,
per site, task and day, whether a task is recommended, deferred or skipped.
Every step is a DataFrame -> DataFrame operator; jobs in ``verdant.plans``
chain them over a folder of tables.
"""

__version__ = "0.1.0"
