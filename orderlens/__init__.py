"""orderlens: customer and sales analytics for restaurant order data on Apache Spark.

The library turns raw order tables (order lines, their add-ons and discounts,
and a calendar) into an order revenue fact, customer value snapshots, RFM
segments and location performance, and answers the reports built on them.
Every operator is a lazy DataFrame transformation; jobs in ``orderlens.plans``
add the reading, writing and publishing around them.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
