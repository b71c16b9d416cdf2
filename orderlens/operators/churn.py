"""The chance that a customer doesn't order again, learned from how earlier customers went on.

The model looks back to the days that ended one horizon before the as-of date
D: there, it is known by D who ordered again. What it learns from their
recency, order counts and rhythm is applied to the same figures at D. Orders
after D, and undated ones, take no part.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.orders import DateLike, date_lit, orders_up_to
from orderlens.session import materialize

HORIZON_DAYS = 90
"""A customer is lost if no order comes within so many days."""

LOOK_BACK_DAYS = (30, 90, 180)
"""Order counts over these trailing windows describe a customer; older orders only tell how long ago the last one was."""

FEATURES = ("recency", "is_older", *(f"orders_{n}" for n in LOOK_BACK_DAYS), "gap", "missed")


def _described(orders: DataFrame, day: Column) -> list[Column]:
    """What is known about a customer on ``day``, as sums over ``orders`` (user_id, order_date)."""
    until = F.col("order_date") <= day
    recent = until & (F.col("order_date") > F.date_sub(day, LOOK_BACK_DAYS[-1]))
    within = lambda n: F.count_if(until & (F.col("order_date") > F.date_sub(day, n)))
    last = F.max(F.when(until, F.col("order_date")))
    return [
        F.datediff(day, last).alias("days_since_last_order"),
        *(within(n).alias(f"n_{n}") for n in LOOK_BACK_DAYS),
        F.datediff(last, F.min(F.when(recent, F.col("order_date")))).alias("span"),
    ]


def _features(customers: DataFrame) -> DataFrame:
    """Model inputs from a customer's figures; all are finite for every customer."""
    days, longest = F.col("days_since_last_order"), LOOK_BACK_DAYS[-1]
    orders = F.col(f"n_{longest}")
    # The usual time between orders; a single order tells none, and counts as the whole window.
    gap = F.when(orders > 1, F.greatest(F.col("span"), F.lit(1)) / (orders - 1)).otherwise(longest)
    capped = F.least(days, F.lit(longest))
    inputs = {
        "recency": F.log1p(capped),
        "is_older": (days >= longest).cast("double"),
        **{f"orders_{n}": F.log1p(f"n_{n}") for n in LOOK_BACK_DAYS},
        "gap": F.log1p(gap),
        "missed": F.log1p(capped / gap),
    }
    return customers.withColumns(inputs)


def churn_probability(fact_exact: DataFrame, as_of: DateLike, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per known customer with an order up to D: the chance of none in the next ``horizon`` days.

    Without earlier customers of both outcomes there is nothing to learn from;
    everyone then gets the same chance, the share of those lost before, or a
    half if there were none.
    """
    d = date_lit(as_of)
    past = F.date_sub(d, horizon)
    orders = orders_up_to(fact_exact, as_of).where("user_id is not null").select("user_id", "order_date")
    customers = materialize(
        orders.groupBy("user_id").agg(
            F.struct(*_described(orders, d)).alias("now"),
            F.struct(*_described(orders, past)).alias("then"),
            (F.max("order_date") <= past).cast("double").alias("lost"),
        )
    )
    known = customers.where("then.days_since_last_order is not null").select("lost", "then.*")
    lost, total = known.agg(F.sum("lost"), F.count("*")).first()
    now = customers.select("user_id", "now.*")
    if lost and lost < total:
        examples = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_features(known))
        model = LogisticRegression(labelCol="lost", regParam=1e-4, maxIter=50).fit(examples)
        # Not model.transform: a fitted model holds its session, which can't be sent to tasks once a query was observed in it.
        weighted = (F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients))
        margin = reduce(add, weighted, F.lit(float(model.intercept)))
        scored = _features(now).withColumn("churn_probability", 1 / (1 + F.exp(-margin)))
    else:
        scored = now.withColumn("churn_probability", F.lit(lost / total if total else 0.5))
    return scored.select("user_id", "days_since_last_order", "churn_probability", d.alias("as_of_date"))
