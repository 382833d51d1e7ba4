"""Connected components of a link table, by spreading the least label and jumping along labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.rows import written


def least_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of ``links`` (columns ``a`` and ``b``), the label being the
    least node that links lead to.

    Each round gives a node the least label among its own and its neighbours',
    then the label of that label, so chains halve in length each time. Links
    of a node are combined inside tasks before they are shuffled; each round
    is written, so a lost executor costs one round.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).toDF("a", "b").distinct())
    labels = written(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("label")
    ))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        heard = labels.join(near, labels["node"] == near["a"]).select("node", F.least("label", "near").alias("next"), "label")
        jump = labels.select(F.col("node").alias("at"), F.col("label").alias("beyond"))
        moved = written(heard.join(jump, heard["next"] == jump["at"]).select(
            "node", F.least("next", "beyond").alias("new"), "label"
        ))
        labels = moved.select("node", F.col("new").alias("label"))
        if moved.where("new <> label").isEmpty():
            return labels
