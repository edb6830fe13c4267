"""galley: incremental, layered food-truck sales pipelines on PySpark.

Raw point-of-sale and user extracts are loaded once into raw tables, harmonized
into an order-line view and a user view, and rolled up into daily city metrics
that put sales next to the weather. Every job is a Spark DataFrame plan; the
incremental jobs keep their progress in plain Parquet tables so that they can
be stopped and restarted at any point.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
