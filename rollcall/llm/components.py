"""Connected components by contracting links, as joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import staged


def merge_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``node``, ``label``) with labels merged along ``links``.

    ``links`` has pairs of labels (``a``, ``b``) in either direction.  In each
    pass every linked label takes the smallest label it sees and follows it
    once more; links inside a merged label vanish.  The number of passes grows
    with the logarithm of the longest chain, and a label with any number of
    links only costs a minimum.
    """
    links = staged(links.where("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        far = near.select(F.col("a").alias("to"), F.col("to").alias("next"))
        moved = staged(near.join(far, "to").select("a", F.col("next").alias("to")), "label-moves")
        labels = staged(
            labels.join(moved.withColumnRenamed("a", "label"), "label", "left")
            .select("node", F.coalesce("to", "label").alias("label")), "labels")
        ends = moved.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = staged(
            links.join(moved, "a").join(ends, "b")
            .where("to <> to_b").select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(),
            "links")
    return labels
