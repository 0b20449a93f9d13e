"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelog.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of ``links`` (``a, b``): the least id it reaches.

    In each round every id takes the least label among its neighbours, then
    the label of that label, so labels cover twice the distance each round.
    The per-id minimum is combined before the shuffle and labels are read
    from written tables, so an id with very many links is spread over tasks.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = stored(both, "links")
    labels = stored(
        edges.groupBy(F.col("a").alias("id")).agg(
            F.least(F.min("b"), F.first("a")).alias("component")
        ),
        "labels",
    )
    while True:
        near = stored(
            edges.join(labels, edges.b == labels.id)
            .groupBy("a")
            .agg(F.min("component").alias("near")),
            "labels",
        )
        least = stored(
            labels.join(near, labels.id == near.a).select(
                "id", "component", F.least("component", "near").alias("least")
            ),
            "labels",
        )
        if least.where("least < component").isEmpty():
            return labels
        onward = least.select(F.col("id").alias("least"), F.col("least").alias("onward"))
        labels = stored(
            least.drop("component")
            .join(onward, "least", "left")
            .select("id", F.least("least", "onward").alias("component")),
            "labels",
        )
