"""Links within groups of any size, without comparing all pairs of a large group.

A group is cut into blocks that one task can compare.  First each block is
compared in itself, together with a few pivots that all blocks of the group
share, so that a text's copies hang together across blocks.  Members of the
group's largest component need no comparing with each other any more; only the
others are still compared with all, by pairs of blocks.  No link is lost, and a
group that consists of copies takes work in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm import tables
from ratewise.llm.components import components

#: A group of several blocks has about one pivot for this many members of a block.
PIVOT_SHARE = 50


def links(members: DataFrame, blocks: DataFrame, contents: DataFrame, label: Callable[[pa.ChunkedArray], np.ndarray]) -> DataFrame:
    """Links ``a`` - ``b`` that connect exactly the nodes which linked pairs within groups connect.

    ``members`` has ``group``, ``node`` and ``content``, ``blocks`` the number of
    ``blocks`` for each group, and ``contents`` the ``content`` of each node.
    ``label`` gives, for each of a task's contents, the smallest position that
    it reaches through links.
    """
    def compare(task: pa.Table) -> pa.Table:
        nodes, first = task["node"].to_numpy(), label(task["content"])
        moved = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": pa.array(nodes[moved]), "b": pa.array(nodes[first[moved]])})

    large = tables.keep(blocks.filter("blocks > 1").select("group", "blocks"), "large-groups")
    of = F.coalesce("blocks", F.lit(1))
    pivot = F.pmod(F.xxhash64("node", F.lit("pivot")), of * PIVOT_SHARE) == 0
    place = F.when(pivot, F.sequence(F.lit(0), of - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), of).cast("int")))
    found = tables.keep(members.join(large, "group", "left").select("group", "node", "content", F.explode(place).alias("block"))
                        .groupBy("group", "block").applyInArrow(compare, "a long, b long"), "links-in-blocks")
    if large.isEmpty():
        return found
    placed = remaining(members.select("group", "node").join(large, "group"), components(found))
    return found.union(placed.join(contents, "node").groupBy("group", "i", "j").applyInArrow(compare, "a long, b long"))


def remaining(members: DataFrame, parts: DataFrame) -> DataFrame:
    """group, node and the pairs of blocks ``i``, ``j`` in which nodes outside a group's largest component meet all others.

    Blocks of such nodes come first in number, then those of the largest component.
    If leaving that component out would spare no block, its nodes are dealt out
    with the others.  A block meets itself in each of its pairs, so it needs none alone.
    """
    inside = tables.keep(members.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")), "large-group-members")
    sizes = inside.groupBy("group", "blocks", "component").agg(F.count("*").alias("n"))
    share = lambda n: F.ceil(n * F.col("blocks") / F.col("total")).cast("int")
    spares = F.col("apart") < F.col("blocks")
    largest = tables.keep(
        sizes.groupBy("group", "blocks").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("total"))
        .filter("top.n < total").withColumn("apart", share(F.col("total") - F.col("top.n")))
        .select("group", "apart", F.when(spares, F.col("top.component")).alias("largest"),
                F.when(spares, share(F.col("top.n"))).alias("together")), "largest-components")
    alone, code = ~F.col("component").eqNullSafe(F.col("largest")), F.xxhash64("node")
    block = F.when(alone, F.pmod(code, F.col("apart"))).otherwise(F.col("apart") + F.pmod(code, F.col("together"))).cast("int")
    last = F.when(alone, F.col("apart") + F.coalesce("together", F.lit(0))).otherwise(F.col("apart")) - 1
    return (inside.join(largest, "group").select("group", "node", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
            .filter("block != other")
            .select("group", "node", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
