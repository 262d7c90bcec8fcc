"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where component
    is the component's smallest node.

    Each round renames every node to its smallest neighbour, or keeps it if it
    is smaller, and drops links within a name; the links shrink fast and hubs
    are aggregated before the shuffle. No link leaves the cluster.
    """
    links = staged(links.select("a", "b").filter("a <> b").distinct(), "links")
    names = []
    while links.limit(1).count():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("to")).select(F.col("a").alias("node"), F.least("a", "to").alias("to"))
        names.append(staged(smallest, "names"))
        left, right = names[-1].toDF("a", "from_a"), names[-1].toDF("b", "from_b")
        renamed = links.join(left, "a").join(right, "b").select(F.col("from_a").alias("a"), F.col("from_b").alias("b"))
        links = staged(renamed.filter("a <> b").distinct(), "links")
    if not names:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    out = names[0].toDF("node", "component")
    for later in names[1:]:
        out = out.join(later.toDF("component", "to"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return out
