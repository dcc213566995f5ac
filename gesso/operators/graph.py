"""Connected components of records linked through shared tokens.

Records and tokens form a bipartite graph. Every record starts labelled with
its own id; each round, a token takes the smallest label of its records and a
record the smallest label of its tokens, and then every record takes its
label's own label (a shortcut that halves long chains), until no label
changes. The aggregations combine per partition before the shuffle, so a
token shared by a third of all records does not reach one task whole, and
each round is checkpointed to the shared folder to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gesso.session import shared_dir


def connected_components(links: DataFrame, node: str, token: str,
                         max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``links`` holds (node, token) pairs; nodes sharing a token are linked, and
    links are followed transitively. Returns (node, component) for the nodes in
    ``links``.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.col(node).alias("n"), F.col(token).alias("t")).distinct()
    edges = edges.checkpoint(eager=True)
    labels = edges.groupBy("n").agg(F.min("n").alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        token_label = (edges.join(labels, "n").groupBy("t").agg(F.min("label").alias("tl")))
        proposed = (edges.join(token_label, "t").groupBy("n").agg(F.min("tl").alias("nl")))
        hooked = (labels.join(proposed, "n", "left")
                  .select("n", F.col("label").alias("old"),
                          F.least("label", F.coalesce("nl", "label")).alias("label")))
        # Shortcut: a node whose label names another node takes that node's label.
        parents = hooked.select(F.col("n").alias("p"), F.col("label").alias("pl"))
        updated = (hooked.join(parents, hooked["label"] == parents["p"], "left")
                   .select("n", F.least("label", F.coalesce("pl", "label")).alias("label"), "old")
                   .withColumn("moved", F.col("label") < F.col("old")).drop("old")
                   .checkpoint(eager=True))
        changed = updated.where("moved").limit(1).count()
        labels = updated.drop("moved")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
