"""A plain-Python statement of the answer rules, applied one payload at a time.

Used by the tests as a brute-force check of the Spark jobs.
"""

import datetime as dt
import json
import re

DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN")


def _date(d):
    if not isinstance(d, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        return None
    try:
        return dt.date.fromisoformat(d)
    except ValueError:
        return None


def _number(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and DECIMAL.fullmatch(v.strip(" ")) is not None


def _blank(x):
    return x is None or x == ""


def judge(status, body, series_id):
    """Return (reason, n_elements, rows) with rows as [(date, value), ...]."""
    if status != 200 or body is None:
        return "http", None, None
    try:
        doc = json.loads(body)
    except ValueError:
        return "not_json", None, None
    if not isinstance(doc, dict):
        return "not_json", None, None
    if "observations" not in doc:
        return None, None, []
    obs = doc["observations"]
    if not isinstance(obs, list) or any(not isinstance(e, dict) for e in obs):
        return "bad_observations", None, None
    if any(series_id in e and not isinstance(e[series_id], dict) for e in obs):
        return "bad_cell", None, None
    if any(not _blank(e.get("d")) and _date(e.get("d")) is None for e in obs):
        return "bad_date", None, None
    cells = [e.get(series_id) if isinstance(e.get(series_id), dict) else None for e in obs]
    if any(c is not None and not _blank(c.get("v")) and not _number(c.get("v")) for c in cells):
        return "bad_value", None, None
    rows = []
    for e, c in zip(obs, cells):
        v = c.get("v") if c is not None else None
        if not _blank(e.get("d")) and not _blank(v):
            rows.append((_date(e["d"]), float(v.strip(" ")) if isinstance(v, str) else float(v)))
    return None, len(obs), rows
