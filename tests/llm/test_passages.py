"""Repeated passages, shared test items, term use and the address filter against plain versions, over small tables with odd rows.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import decontamination, periodic_runs, source_divergence, url_filter

DOCS = "doc_id long, text string, lang string, source string, n long, items string, found string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def table(spark, texts):
    """Documents with null languages and sources, a repeated row, and columns that operators use as names."""
    rows = [(k, t, (None, "en", "de")[k % 3], None if k % 5 == 0 else f"s{k % 4}", k, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id " * 30, None, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def repeats(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a " * 23, "a " * 24, "a b " * 11, "a b " * 12, "x " * 3000]
    for _ in range(60):
        words = [rng.choice("abcdefgh") for _ in range(rng.randrange(5, 40))]
        period = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 60))]
        texts.append("\t".join(words + (period * 7)[:rng.randrange(1, 7 * len(period) + 1)] + words))
    return table(spark, texts)


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if i > start and length >= max(24, 3 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((a, q, length) for (a, length), q in found.items())


def test_runs_and_what_they_leave(repeats):
    got = periodic_runs.periodic_runs(repeats).collect()
    want = []
    for doc in repeats.collect():
        words = (doc.text or "").split()
        runs = plain_runs(words)
        gone = {i for a, q, length in runs for i in range(a + q, a + length)}
        want.append((doc.doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in gone) if runs else None))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in got), key=repr) == sorted(want, key=repr)
    assert sum(bool(runs) for _, runs, _ in want) > 30


def test_z_function():
    assert periodic_runs.z_function(list("aabaab"))[1:] == [1, 0, 3, 1, 0]


ITEMS = [(1, "The quick, brown fox; jumps over 12 lazy dogs today and sleeps"), (1, "Other words"), (2, "short One"), (3, None), (4, "..."),
         (None, "an item without any id")]


@pytest.mark.parametrize("index_bytes", [1 << 20, 40])
def test_passages_of_items(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)  # the small one needs several passes
    long = "the QUICK brown fox -- jumps over\n12 lazy dogs today and sleeps"
    texts = [None, "", "été " + long + " é and more words " * 6, long, "the quick brown fox jumps over 12 lazy dogs", "short", "a short  one, a short.one",
             "other short one", "An item without any ID", long.replace("12", "13")]
    docs, items = table(spark, texts), spark.createDataFrame(ITEMS, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    want = []
    for doc in docs.collect():
        own, hit, ids = words(doc.text), set(), set()
        for item, text in ITEMS:
            w = words(text)
            size = min(10, len(w))
            for k in range(len(w) - size + 1 if w else 0):
                for i in range(len(own) - size + 1):
                    if own[i:i + size] == w[k:k + size]:
                        hit |= set(range(i, i + size))
                        ids.add("" if item is None else str(item))
        want.append((doc.doc_id, len(own), len(hit), sorted(ids)))
    found = decontamination.overlaps(docs, items)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=repr) == sorted(want, key=repr)
    left = {r.doc_id: r.text for r in decontamination.decontaminate(docs, items).collect()}
    assert left[2] == "été " + " é and more words " * 6 and 3 not in left and left[4] == texts[4]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert periodic_runs.periodic_runs(none).isEmpty()
    assert source_divergence.divergence(none).isEmpty()
    assert decontamination.overlaps(none, items).isEmpty()
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontamination.overlaps(one, items.limit(0)).select("n_words", "n_hit").collect() == [(2, 0)]


def test_term_use_of_sources(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 20)  # several counts of one term from each task
    rng = random.Random(9)
    texts = [None, "", "1 2 3"] + [" ".join(rng.choice(["The", "cat", "Été", "a1b", "x_y", "dog's"]) for _ in range(rng.randrange(9))) for _ in range(360)]
    docs = table(spark, texts)
    counts, seen, sources = {}, {}, {}
    for d in docs.collect():
        lang, source = d.lang or "", d.source or ""
        own = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(d.text))
        counts.setdefault((lang, source), Counter()).update(own)
        seen.setdefault(lang, Counter()).update(set(own))
        sources.setdefault(lang, set()).add(source)
    want = []
    for lang, names in sources.items():
        kept = [t for t, n in seen[lang].items() if n >= 30]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        whole = share(sum((counts[lang, s] for s in names), Counter()))
        shares = {s: share(counts[lang, s]) for s in names}
        for s in names:
            pair = [(sum(abs(shares[s][t] - shares[o][t]) for t in kept), o) for o in names - {s}]
            term = [(shares[s][t] - whole[t], t) for t in kept if counts[lang, s][t] and shares[s][t] > whole[t]]
            for part, found in (("pair", pair), ("term", term)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                want += [(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)]
    assert sorted(map(tuple, source_divergence.divergence(docs).collect())) == sorted(want)
    assert {w[2] for w in want} == {"pair", "term"}


@pytest.mark.parametrize("size", [100, 200_000])
def test_few_unlisted_addresses_pass_the_filter(spark, size):
    keys = spark.range(2 * size).select("id", F.concat(F.lit("="), F.col("id").cast("string")).alias("key"))
    words = url_filter.bloom_filter(keys.filter(F.col("id") < size))
    rows = np.array(keys.orderBy("id").select(F.xxhash64("key"), url_filter.place("key")).collect(), np.int64)
    passed = url_filter.possible(words, rows[:, 0].copy(), rows[:, 1].copy())
    assert passed[:size].all() and passed[size:].mean() < 0.01
