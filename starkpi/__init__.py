"""starkpi: retail star-schema analytics on Spark.

The package loads a four-table retail star (calendar, region list, product catalog and
sales lines), validates it, and computes the revenue, order, unit and order-value KPIs
that a sales dashboard needs, from monthly trends to basket mining and forecasts.
Everything is expressed with DataFrame operations so that Catalyst plans the joins and
aggregations and the work runs on the executors.
"""

from starkpi.star import Star, load_star

__all__ = ["Star", "load_star"]
