"""Security-operations analytics on Apache Spark.

Transforms raw feeds of alerts, cases, automation runs and monitored systems into typed tables,
facts, monthly KPIs, dashboards and data quality checks. See the README for the project layout.
"""

__version__ = "0.1.0"
