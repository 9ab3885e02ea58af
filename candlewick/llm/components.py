"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (columns ``a`` and ``b``).

    Every id takes the smallest label among its neighbours, then the label of that label, until nothing
    changes. Labels are aggregated before they are shuffled, so an id with very many links is no hot spot.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        heard = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("heard"))
        lower = labels.join(heard, "id").select("id", F.col("component").alias("before"), F.least("component", "heard").alias("component"))
        above = labels.select(F.col("id").alias("component"), F.col("component").alias("top"))
        step = saved(lower.join(above, "component").select("id", "before", F.least("component", "top").alias("component")), "labels")
        labels = step.select("id", "component")
        if step.filter("component != before").isEmpty():
            return labels
