"""Column expressions that read a rates-API answer without a Python UDF.

An answer is a JSON object ``{"observations": [{"d": "YYYY-MM-DD",
"<series_id>": {"v": "<number>"}}, ...]}``; the value cell is named after the
series, so it is looked up per row with a map access keyed by the row's
series id.  All checks run on the parsed array with higher-order functions,
inside the row, so judging a whole answer needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise.functions.parsing import blank, decimal_value, iso_date

# Reasons an answer cannot be loaded, in the order they are tested.
REASONS = ("http", "not_json", "bad_observations", "bad_cell", "bad_date", "bad_value")


OBJECT = "map<string,variant>"

# Session setting under which Spark's JSON parser accepts an object that repeats a name.
REPEATED_NAMES = ("spark.sql.variant.allowDuplicateKeys", "true")


def documents(body: Column) -> Column:
    """The JSON values in a body, read once: an array of objects, with NULL for a value of another kind.

    A usable body holds exactly one value.  Text after it and single quotes are
    not accepted; such a body, or one of more than 128 MB, gives NULL.  Of a
    name repeated within one object the last value counts, given
    :data:`REPEATED_NAMES`.
    """
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", f"array<{OBJECT}>")


def element_facts(elems: Column, series_id: Column) -> Column:
    """Facts about every observation element, computed once per element.

    Each step is its own ``transform`` over the previous step's array, so
    later steps read a plain struct field instead of computing it again.
    """
    text = lambda value: F.try_variant_get(value, "$", "string")
    cells = F.transform(elems, lambda m, i: F.struct(
        i.alias("pos"), m.isNotNull().alias("is_obj"), text(m["d"]).alias("d"),
        F.coalesce(F.map_contains_key(m, series_id), F.lit(False)).alias("has_cell"),
        F.try_variant_get(m[series_id], "$", OBJECT).alias("cell")))
    typed = F.transform(cells, lambda x: F.struct(
        x["pos"].alias("pos"), x["is_obj"].alias("is_obj"), x["d"].alias("d"),
        (x["has_cell"] & x["cell"].isNull()).alias("bad_cell"),
        text(x["cell"]["v"]).alias("v"), iso_date(x["d"]).alias("observation_date")))
    valued = F.transform(typed, lambda x: F.struct(
        x["pos"].alias("pos"), x["is_obj"].alias("is_obj"), x["d"].alias("d"), x["bad_cell"].alias("bad_cell"),
        x["v"].alias("v"), x["observation_date"].alias("observation_date"), decimal_value(x["v"]).alias("value")))
    return F.transform(valued, lambda x: F.struct(
        x["pos"].alias("pos"),
        x["is_obj"].alias("is_obj"),
        x["bad_cell"].alias("bad_cell"),
        (~blank(x["d"]) & x["observation_date"].isNull()).alias("bad_date"),
        (~blank(x["v"]) & x["value"].isNull()).alias("bad_value"),
        (~blank(x["d"]) & ~blank(x["v"])).alias("kept"),
        x["observation_date"].alias("observation_date"),
        x["value"].alias("value")))


def answer_facts(docs: Column, series_id: Column) -> Column:
    """First pass over the :func:`documents` of an answer: is it one object, has it observations, element facts."""
    doc = F.when(F.size(docs) == 1, F.get(docs, F.lit(0)))
    elems = F.try_variant_get(doc["observations"], "$", f"array<{OBJECT}>")
    return F.struct(
        doc.isNotNull().alias("is_object"),
        F.coalesce(F.map_contains_key(doc, "observations"), F.lit(False)).alias("has_obs"),
        element_facts(elems, series_id).alias("facts"))


def judge_answer(http_status: Column, body: Column, facts: Column) -> Column:
    """Second pass, over the struct of :func:`answer_facts` (computed beforehand).

    Gives reason (NULL when usable), the element count and the kept rows
    ``(pos, observation_date, value)``; rows is NULL for an unusable answer.
    """
    elems = facts["facts"]
    has_obs = facts["has_obs"]
    reason = (F.when(F.coalesce(http_status != 200, F.lit(True)) | body.isNull(), F.lit("http"))
              .when(~facts["is_object"], F.lit("not_json"))
              .when(has_obs & (elems.isNull() | F.exists(elems, lambda x: ~x["is_obj"])), F.lit("bad_observations"))
              .when(has_obs & F.exists(elems, lambda x: x["bad_cell"]), F.lit("bad_cell"))
              .when(has_obs & F.exists(elems, lambda x: x["bad_date"]), F.lit("bad_date"))
              .when(has_obs & F.exists(elems, lambda x: x["bad_value"]), F.lit("bad_value")))
    kept = F.transform(
        F.filter(elems, lambda x: x["kept"]),
        lambda x: F.struct(x["pos"].alias("pos"), x["observation_date"].alias("observation_date"),
                           x["value"].alias("value")))
    usable = reason.isNull()
    return F.struct(
        reason.alias("reason"),
        F.when(usable & has_obs, F.size(elems)).alias("n_elements"),
        F.when(usable, F.coalesce(kept, F.array())).alias("rows"),
    )
