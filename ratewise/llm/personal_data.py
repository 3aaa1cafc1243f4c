"""Finding and redacting personal data, inside Spark's own expressions.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; these always count.  Loose generators then propose further spans:
phone numbers without a country code, written-out e-mail addresses, keys and
passwords, identity numbers.  Boosted trees score every proposal by its format
and the words before it, and those above a threshold calibrated for precision
are added.  The trees are turned into column expressions, so a text is judged
within its row: no shuffle, no Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables

#: The strict kinds, in the order in which their spans are listed.  A match starts where a run starts or the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: The loose generators.
PROPOSALS = {
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]{1,63}+(?:\x20?[\[(]\x20?dot\x20?[\])]\x20?[A-Za-z0-9-]{1,63}+|\.[A-Za-z0-9-]{1,63}+)+",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = [*PATTERNS, *(k for k in PROPOSALS if k not in PATTERNS)]
CONTEXT_CHARS = 24
#: Words before a span that speak for or against personal data.
CUES = r"(?i)(?:token|secret|passw|api.?key|access.?key|credential|bearer|private|phone|call|tel|fax|mobile|mail|contact|write|ssn|social|identity|passport)"
COUNTER_CUES = r"(?i)(?:commit|checksum|sha|md5|version|isbn|issn|doi|order|page|part|model|figure|table|build|revision|file|width)"
FEATURES = 8
#: Rows made for training, and the precision that the threshold must reach on the third of them held out.
TRAINING_ROWS, MIN_PRECISION = 3000, 0.99
#: Matches whose places are added up together.
BLOCK = 256
SPAN = "array<struct<kind:int,start:int,end:int,hit:string,before:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str, kind: int, wanted: Column) -> Column:
    """All matches of a pattern with their places (code points, end exclusive) and the text before them.

    The text is only searched where ``wanted`` holds.  Places are running sums
    over the matches, added up within blocks first: an array grows by copying, so
    one pass over all matches of a text would take the square of their number.
    """
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.array().cast(SPAN)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["hit"].alias("hit"),
                        F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found"))

    def shifted(block: Column, by: Column) -> Column:
        return F.transform(block["found"], lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["hit"].alias("hit"), s["before"].alias("before")))

    def placed(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda k: F.aggregate(
            F.slice(pairs, k, F.lit(BLOCK)), F.struct(F.lit(0).alias("at"), none.alias("found")), step))
        ends = lambda done: F.aggregate(done, F.array(F.lit(0)), lambda at, block: F.array_append(at, F.element_at(at, -1) + block["at"]))
        return bound(blocks, lambda done: F.flatten(F.zip_with(
            done, F.slice(ends(done), F.lit(1), F.size(done)), shifted)))

    pairs = F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)), lambda h, g: F.struct(h.alias("hit"), g.alias("gap")))
    return F.when(wanted, bound(pairs, lambda p: F.when(F.size(p) > 0, placed(p)).otherwise(none))).otherwise(none)


def digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, F.length(number) - place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits(hit)).between(13, 19) & luhn(digits(hit))
    if kind == "phone":
        return F.length(digits(hit)).between(9, 15)
    return F.lit(True)


def strict_spans(text: Column) -> dict[str, Column]:
    """The spans of each strict kind; matches that fail their check are dropped."""
    needs = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"), "phone": text.contains("+")}
    check = lambda kind: lambda s: valid(kind, s["hit"])
    return {kind: F.filter(matches(text, pattern, k, needs[kind]), check(kind)) for k, (kind, pattern) in enumerate(PATTERNS.items())}


def features(hit: Column, before: Column) -> Column:
    """FEATURES numbers on a proposal's format and on the words before it."""
    n = F.length(hit)
    flag = lambda c: c.cast("double")
    return F.array(n.cast("double"), F.length(digits(hit)) / n, F.length(F.regexp_replace(hit, "[A-Za-z0-9]", "")) / n,
                   flag(before.rlike(CUES)), flag(before.rlike(COUNTER_CUES)), flag(before.rlike(r"[=:\"'(]\s*$")),
                   flag(hit.rlike("(?i)at")), F.size(F.array_distinct(F.split(hit, ""))) / n)


def training_rows(spark: SparkSession) -> DataFrame:
    """Made-up proposals with their label: personal data and look-alikes, in turn, with varied formats and contexts."""
    pick = lambda seed, *options: F.element_at(F.array(*map(F.lit, options)), (F.floor(F.rand(seed) * len(options)) + 1).cast("int"))
    number = lambda seed, size: F.lpad(F.floor(F.rand(seed) * 10**size).cast("bigint").cast("string"), size, "0")
    code = F.substring(F.when(F.rand(1) < 0.5, F.sha2(F.col("id").cast("string"), 256))
                       .otherwise(F.regexp_replace(F.base64(F.sha2(F.col("id").cast("string"), 224).cast("binary")), "=", "")),
                       F.lit(1), (16 + F.floor(F.rand(2) * 30)).cast("int"))
    local = F.concat(pick(3, "(", ""), number(4, 3), pick(5, ") ", "-", " "), number(6, 3), pick(7, "-", " ", "."), number(8, 4))
    written = F.concat(pick(9, "ann", "j.doe", "info", "max99"), pick(10, " (at) ", "[at]", " [at] "), pick(11, "mail", "example", "post7"), pick(12, " (dot) ", ".", "[dot]"), pick(13, "com", "org", "net"))
    identity = F.concat(number(14, 3), F.lit("-"), number(15, 2), F.lit("-"), number(16, 4))
    words = pick(17, "the end of it ", "and then ", "with this ", "", "in the ")
    cases = [(code, pick(18, 'token = "', "api_key: ", "password=", "secret = '", "bearer ", "access key "), 1),
             (code, pick(19, "commit ", "sha256:", "checksum ", "file ", "build ", "version "), 0),
             (code, words, 0), (local, pick(20, "call ", "phone: ", "tel. ", "fax ", "mobile "), 1),
             (local, pick(21, "order ", "part ", "isbn ", "model ", "table "), 0), (local, words, 0),
             (written, pick(22, "write to ", "contact ", "", "mail: "), 1), (identity, pick(23, "ssn ", "social security ", "identity no. "), 1),
             (identity, pick(24, "order ", "part ", "", "model "), 0),
             (F.concat(pick(25, "self-", "well-", "figure-of-"), F.lit("adjusting-mechanism-"), number(26, 1)), words, 0)]
    case = F.col("id") % len(cases)
    choose = lambda k: F.coalesce(*(F.when(case == i, F.lit(c[k]) if k == 2 else c[k]) for i, c in enumerate(cases)))
    return spark.range(0, TRAINING_ROWS, 1, 1).select(
        "id", choose(0).alias("hit"), F.concat(words, choose(1)).alias("before"), choose(2).cast("double").alias("label"))


def tree_columns(description: str, values: Column) -> Column:
    """The weighted sum of boosted trees, from their printed form, as one expression over a row's features."""
    lines = [line.strip() for line in description.splitlines()]
    total, at = F.lit(0.0), 0

    def node() -> Column:
        nonlocal at
        line, at = lines[at], at + 1
        if line.startswith("Predict:"):
            return F.lit(float(line.split(":")[1]))
        feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        below = node()
        at += 1  # the line of Else
        return F.when(values[int(feature)] <= float(bound), below).otherwise(node())

    while at < len(lines):
        line, at = lines[at], at + 1
        if tree := re.fullmatch(r"Tree \d+ \(weight (\S+)\):", line):
            total = total + float(tree[1]) * node()
    return total


@lru_cache(maxsize=4)
def model(spark: SparkSession) -> tuple[str, float]:
    """The boosted trees in printed form, and the least margin at which held-out proposals reach MIN_PRECISION."""
    rows = tables.keep(training_rows(spark).withColumn("values", features(F.col("hit"), F.col("before"))), "proposals")
    trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1).fit(
        rows.filter("id % 3 != 1").select("label", array_to_vector("values").alias("features"))).toDebugString
    held_out = rows.filter("id % 3 = 1").select("label", F.round(tree_columns(trees, F.col("values")), 3).alias("margin"))
    counts = held_out.groupBy("margin").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(F.desc("margin")).collect()
    good = n = 0
    least = float("inf")
    for row in counts:
        good, n = good + row["good"], n + row["n"]
        if good >= MIN_PRECISION * n:
            least = row["margin"]
    return trees, max(least, 0.0)


def find(docs: DataFrame) -> DataFrame:
    """``row``, ``text``, and the arrays ``base_spans`` and ``spans`` of kind, start and end, by kind and start.

    ``row`` holds all columns of ``docs``, so none of them can clash with the
    others.  Places count code points, ends are exclusive.  ``spans`` holds all base
    spans and the accepted proposals that reach beyond them and beyond the
    accepted proposals of earlier kinds, so a key that holds a card number is
    still found whole.  A null text has no spans.
    """
    trees, least = model(docs.sparkSession)
    docs = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["text"])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    needs = {"phone": text.rlike("[0-9]{3}[ .-][0-9]{4}"), "email": text.rlike(r"[\[(] ?at ?[\])]"),
             "secret": text.rlike("[A-Za-z0-9+/_-]{16}"), "identity": text.rlike("-[0-9]{2}-")}
    proposed = F.concat(*(matches(text, pattern, KINDS.index(kind), needs[kind]) for kind, pattern in PROPOSALS.items()))
    valued = F.transform(proposed, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                      features(s["hit"], s["before"]).alias("values")))
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))

    def reaches_beyond(s: Column, others: Column) -> Column:
        covered = F.aggregate(F.sort_array(F.transform(others, place)), s["start"],
                              lambda at, o: F.when(o["start"] <= at, F.greatest(at, o["end"])).otherwise(at))
        return covered < s["end"]

    found = docs.withColumn("base_spans", F.transform(F.concat(*strict_spans(text).values()), plain))
    found = found.withColumn("proposals", F.transform(F.filter(valued, lambda s: tree_columns(trees, s["values"]) >= least), plain))
    added = F.filter("proposals", lambda s: reaches_beyond(s, F.concat("base_spans", F.filter("proposals", lambda o: o["kind"] < s["kind"]))))
    return found.withColumn("spans", F.sort_array(F.concat("base_spans", added))).drop("proposals")


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of the text replaced by its kind in brackets; overlapping spans are replaced as one."""
    found = find(docs)
    by_place = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")

    def merge(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["kind"].alias("kind"), last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] > s["start"]),
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(s)))

    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    text, whole = F.col("text"), F.col("merged")
    ends = F.concat(F.array(F.lit(0)), F.transform(whole, lambda s: s["end"]))
    parts = F.transform(whole, lambda s, k: F.concat(F.substring(text, ends[k] + 1, s["start"] - ends[k]), names[s["kind"]]))
    rest = F.substring(text, F.element_at(ends, -1) + 1, F.length(text))
    merged = found.withColumn("merged", F.aggregate(by_place, none, merge))
    redacted = F.when(F.size("merged") > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(text)
    return merged.select(*(redacted.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find(tables.load(spark, tables_dir, "documents").select("doc_id", "text"))
    of_kind = lambda k: lambda s: s["kind"] == k
    counts = [F.size(F.filter("base_spans", of_kind(k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    return found.select("row.doc_id", *counts, F.sha2(listed("base_spans").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
