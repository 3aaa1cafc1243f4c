"""Allowing and blocking pages by their address, with long lists of addresses.

A list entry is a rule (a host and the beginning of a path, such as
``example.net/en/``) or a single address to block.  All entries go into a
blocked Bloom filter with room for them.  Each distinct address is looked up under
every key that could match it; the few keys that pass the filter are joined
with the exact list, which removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm import tables

#: Rules as (entry, verdict): an entry covers its host, all subdomains and every path that starts with its own.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: A key sets one bit in each of the WORDS words of its block.  With so many keys a block, about 1 in 1000 others pass.
WORDS, KEYS_PER_BLOCK = 8, 24
#: The filter takes 64 bytes a block, 64 MB at most.  A list too long for that lets more keys through to the exact join.
MAX_BLOCKS = 1 << 20
#: Marks the key of a whole address, which no rule can equal.
WHOLE = "="
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: str) -> F.Column:
    """What follows the first ``://``, up to a slash, question mark or hash, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path(url: str) -> F.Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def n_blocks(n_keys: int) -> int:
    """The power of two with room for the keys."""
    return min(MAX_BLOCKS, 1 << max(4, (n_keys // KEYS_PER_BLOCK).bit_length()))


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """The filter over the column ``key``, a row of WORDS words for each block."""
    words = np.zeros((n_blocks(entries.count()), WORDS), np.int64)
    hashed = entries.select(F.xxhash64("key").alias("h"), place("key").bitwiseAND(len(words) - 1).alias("block"))
    masks = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(h, {6 * w}) & 63 as int))")).alias(f"w{w}") for w in range(WORDS)]
    for row in hashed.groupBy("block").agg(*masks).toLocalIterator():
        words[row["block"]] = row[1:]
    return words


def place(key: str) -> F.Column:
    """A second hash, which picks the block of a key apart from its bits."""
    return F.xxhash64(key, F.lit(1))


def possible(words: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each key, by its two hashes: false only for keys that are not listed."""
    rows = words[places & (len(words) - 1)].view(np.uint64)
    bits = (hashes.view(np.uint64)[:, None] >> np.arange(0, 6 * WORDS, 6, dtype=np.uint64)) & np.uint64(63)
    return ((rows >> bits) & np.uint64(1)).all(axis=1)


def judge(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``rules`` has ``rule`` and ``verdict``, ``listed`` the ``url`` of addresses
    to block (host and path count).  The longest rule that fits decides;
    without one, a listed address is blocked and any other allowed.  A null
    address, or one without ``://``, has an empty host and path and is allowed.
    """
    exact = listed.select(F.concat(F.lit(WHOLE), host("url"), path("url")).alias("key"), F.lit(None).cast("string").alias("rule"),
                          F.lit("block").alias("verdict")).filter(F.col("key") != WHOLE)
    entries = tables.keep(rules.select(F.col("rule").alias("key"), "rule", "verdict").filter("key is not null")
                          .unionByName(exact).dropDuplicates(["key"]), "url-list")
    words = bloom_filter(entries)
    rule_host = F.substring_index("rule", "/", 1)
    shapes = rules.filter("rule is not null").select(F.length("rule") - F.length(rule_host), F.size(F.split(rule_host, r"\."))).distinct().collect()
    lengths, most_labels = {n for n, _ in shapes}, max((n for _, n in shapes), default=1)

    @F.pandas_udf("boolean")
    def may_be_listed(hashes: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series(possible(words, hashes.to_numpy(np.int64), places.to_numpy(np.int64)))

    addresses = pages.select("url").filter("url is not null").distinct().select("url", host("url").alias("host"), path("url").alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.lit(n) for n in sorted(lengths))), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(suffixes, lambda h: F.transform(starts, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    whole = F.array(F.concat(F.lit(WHOLE), F.col("host"), F.col("path")))
    looked_up = (addresses.filter("host != ''").select("url", F.explode(F.concat(keys, whole)).alias("key"))
                 .filter(may_be_listed(F.xxhash64("key"), place("key"))))
    best = F.struct(F.coalesce(F.length("rule"), F.lit(0)).alias("size"), "rule", "verdict")
    decided = tables.keep(looked_up.join(entries, "key").groupBy("url").agg(F.max(best).alias("best"))
                          .select(F.col("url").alias("known_url"), "best.rule", "best.verdict"), "url-verdicts")
    return (pages.select("page_id", "url").join(decided, F.col("url") == F.col("known_url"), "left")
            .select("page_id", host("url").alias("host"), path("url").alias("path"), "rule",
                    F.coalesce("verdict", F.lit("allow")).alias("verdict")))
