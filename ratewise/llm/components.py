"""Connected components of links between documents, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm import tables


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (some node of it) for every node of the links ``a`` - ``b``.

    In each round every node joins the neighbour that comes first in a random
    order of that round, or the one which that neighbour joins, and links inside a joined pair disappear.  Rounds grow
    with the logarithm of the longest path; each works on written tables only.
    """
    links = tables.keep(links.filter("a != b").select("a", "b").distinct(), "links")
    found, salt = None, 0
    while not links.isEmpty():
        salt += 1
        place = lambda c: F.struct(F.xxhash64(c, F.lit(salt)).alias("order"), F.col(c).alias("node"))
        sides = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = tables.keep(sides.groupBy("a").agg(F.min(place("b")).alias("first"))
                           .select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("via")), "steps")
        joined = tables.keep(step.join(step.select(F.col("node").alias("via"), F.col("via").alias("joins")), "via")
                             .select("node", "joins"), "joined")
        found = joined if found is None else tables.keep(
            found.join(joined.select(F.col("node").alias("joins"), F.col("joins").alias("next")), "joins", "left")
            .select("node", F.coalesce("next", "joins").alias("joins")), "found")
        left = joined.select(F.col("node").alias("a"), F.col("joins").alias("x"))
        right = joined.select(F.col("node").alias("b"), F.col("joins").alias("y"))
        links = tables.keep(links.join(left, "a").join(right, "b").filter("x != y")
                            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    empty = links.select(F.col("a").alias("node"), F.col("b").alias("joins"))
    return (empty if found is None else found).withColumnRenamed("joins", "component")
