"""Groups cut into blocks hang together exactly as their pairs say, with many, few and no copies."""

import random

import numpy as np
import pytest

from ratewise.llm import groups
from ratewise.llm.components import components


def near(contents):
    """Numbers link when they differ by at most 1: the smallest position that each reaches."""
    values = contents.to_numpy()
    label = np.arange(len(values))
    for _ in values:
        new = np.where(abs(values[:, None] - values[None, :]) <= 1, label[None, :], len(values)).min(axis=1)
        if (new == label).all():
            break
        label = new
    return label


@pytest.mark.parametrize("spread", [1, 400, 3000, 10**9])
def test_links_connect_what_pairs_connect(spark, spread):
    rng = random.Random(spread)
    rows = [(k % 5 // 4, k, rng.randrange(spread)) for k in range(1000)]  # groups of 800 and 200 nodes
    members = spark.createDataFrame(rows, "group long, node long, content long")
    blocks = spark.createDataFrame([(0, 8), (1, 1)], "group long, blocks int")
    got = {r.node: r.component for r in components(groups.links(members, blocks, members.select("node", "content"), near)).collect()}
    got = {k: got.get(k, k) for k in range(1000)}
    for group in (0, 1):
        order = sorted((value, node) for g, node, value in rows if g == group)
        for (low, a), (high, b) in zip(order, order[1:]):
            assert (got[a] == got[b]) == (high - low <= 1)


def test_no_members(spark):
    members = spark.createDataFrame([], "group long, node long, content long")
    assert groups.links(members, spark.createDataFrame([], "group long, blocks int"), members.select("node", "content"), near).isEmpty()


@pytest.mark.parametrize("blocks, copies, most", [(2, 1, 1), (5, 1, 4), (2, 90, 2), (4, 60, 4)])
def test_nodes_meet_in_few_tasks(spark, blocks, copies, most):
    """Every node outside the largest component meets all others, and all go to few tasks."""
    members = spark.range(100).selectExpr("0L AS `group`", "id AS node", f"{blocks} AS blocks")
    parts = spark.range(copies).selectExpr("id AS node", "0L AS component")
    tasks = {}
    for row in groups.remaining(members, parts).collect():
        tasks.setdefault(row.node, []).append((row.i, row.j))
    assert max(map(len, tasks.values())) <= most and all(len(set(t)) == len(t) for t in tasks.values())
    assert all(set(tasks[a]) & set(tasks[b]) for a in range(copies, 100) for b in range(100))
