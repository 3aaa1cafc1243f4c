"""Answer judging and normalization against a brute-force Python reading."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.operators import payloads as P
from tests.payload_rules import judge as py_judge

SERIES = "FXAAABBB"
# Answers made up for the test: one per rule, plus usable odd forms.
BODIES = [
    (200, '{"note": {"ignored": true}, "observations": ['
          '{"d": "2024-01-02", "FXAAABBB": {"v": "1.25"}, "FXCCCBBB": {"v": "1.5"}},'
          '{"d": "2024-01-03", "FXAAABBB": {"v": ""}}, {"d": "2024-01-04", "FXAAABBB": {"v": null}},'
          '{"d": "2024-01-05", "FXAAABBB": {}}, {"d": "2024-01-08"}, {"d": "", "FXAAABBB": {"v": "1.3"}},'
          '{"FXAAABBB": {"v": "1.3"}}, {"d": "2024-01-09", "FXAAABBB": {"v": 0}},'
          '{"d": "2024-01-10", "FXAAABBB": {"v": " 1.5 "}}, {"d": "2024-01-11", "FXAAABBB": {"v": "NaN"}},'
          '{"d": "2024-01-12", "FXAAABBB": {"v": 2.5e1}}]}'),
    (200, '{}'),
    (200, '{"observations": []}'),
    (200, '{"observations": null}'),
    (200, '{"observations": {"d": "2024-01-02"}}'),
    (200, '{"observations": [1, {"d": "2024-01-02"}]}'),
    (200, '{"observations": [{"d": "2024-01-02", "FXAAABBB": null}]}'),
    (200, '{"observations": [{"d": "2024-01-02", "FXAAABBB": "1.3"}]}'),
    (200, '{"observations": [{"d": "2024-02-30", "FXAAABBB": {"v": "1.3"}}]}'),
    (200, '{"observations": [{"d": "2024/03/01", "FXAAABBB": {"v": "1.3"}}]}'),
    (200, '{"observations": [{"d": "2024-03-01", "FXAAABBB": {"v": "n/a"}}]}'),
    (200, '{"observations": [{"d": "2024-03-01", "FXAAABBB": {"v": " "}}]}'),
    (200, '{"observations": [{"d": "2024-03-01", "FXAAABBB": {"v": true}}]}'),
    (200, ''),
    (200, '   '),
    (200, '<html><body><h1>502 Bad Gateway</h1></body></html>'),
    (200, '[1, 2]'),
    (500, '{"observations": []}'),
    (None, None),
    (404, 'not found'),
]


@pytest.fixture(scope="module")
def made_up(spark):
    t0 = dt.datetime(2024, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(i, 100 + i, SERIES, dt.date(2024, 1, 1), dt.date(2024, 1, 31), t0, s, b) for i, (s, b) in enumerate(BODIES)]
    rows.append(rows[0])  # a repeat delivery
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def _expected(rows):
    out = {}
    for pid, _, sid, _, _, _, status, body in rows:
        out[pid] = py_judge(status, body, sid)
    return out


def _same_value(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


def _check(judged_df, expected):
    got = {r["payload_id"]: r for r in judged_df.collect()}
    assert set(got) == set(expected)
    for pid, (reason, n, rows) in expected.items():
        r = got[pid]
        assert r["reason"] == reason, (pid, r["reason"], reason)
        if reason is None:
            assert r["n_elements"] == n, pid
            pairs = [(x["observation_date"], x["value"]) for x in r["rows"]]
            assert len(pairs) == len(rows) and all(p[0] == q[0] and _same_value(p[1], q[1]) for p, q in zip(pairs, rows)), pid


def test_rules_on_made_up_answers(made_up):
    expected = _expected(made_up.collect())
    _check(P.judge(made_up), expected)
    first = {r["payload_id"]: r for r in P.judge(made_up).collect()}[0]
    assert [(x["observation_date"], x["value"]) for x in first["rows"]][:3] == [
        (dt.date(2024, 1, 2), 1.25), (dt.date(2024, 1, 9), 0.0), (dt.date(2024, 1, 10), 1.5)]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_rules_on_landed_answers(spark, data_root, folder):
    path = os.path.join(data_root, folder, "rate_payloads.parquet")
    if not os.path.exists(path):
        pytest.skip("no table")
    df = spark.read.schema(schemas.PAYLOADS).parquet(path)
    _check(P.judge(df), _expected(df.collect()))


def test_normalize_counts_each_payload_once(made_up):
    judged = P.judge(made_up)
    assert P.normalize(judged).filter(F.col("payload_id") == 0).count() == 5
    assert P.quarantine(judged).count() == sum(1 for s, b in BODIES if py_judge(s, b, SERIES)[0])


def _landed(data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip("no table set")
    return tables_dir


def _brute(spark, tables_dir):
    df = spark.read.schema(schemas.PAYLOADS).parquet(os.path.join(tables_dir, "rate_payloads.parquet"))
    seen = {}
    for r in df.collect():
        seen[r["payload_id"]] = (r, py_judge(r["http_status"], r["body"], r["series_id"]))
    return seen


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_jobs_against_brute_force(spark, data_root, folder):
    from ratewise.jobs import requests as jobs
    tables_dir = _landed(data_root, folder)
    seen = _brute(spark, tables_dir)

    # latest_answers
    best = {}
    for pid, (r, (reason, n, rows)) in seen.items():
        if reason is None:
            key = (r["fetched_at"], pid)
            if r["request_id"] not in best or key > best[r["request_id"]][0]:
                best[r["request_id"]] = (key, pid, r["series_id"], len(rows))
    got = {r["request_id"]: r for r in jobs.latest_answers(spark, tables_dir).collect()}
    assert set(got) == set(best)
    for rid, (key, pid, sid, n) in best.items():
        assert (got[rid]["payload_id"], got[rid]["series_id"], got[rid]["n_observations"]) == (pid, sid, n)

    # skipped_observations
    exp = {pid: (n, len(rows), n - len(rows)) for pid, (r, (reason, n, rows)) in seen.items()
           if reason is None and n is not None}
    got = {r["payload_id"]: (r["n_elements"], r["n_kept"], r["n_skipped"])
           for r in jobs.skipped_observations(spark, tables_dir).collect()}
    assert got == exp

    # quarantine_payloads
    exp = {pid: reason for pid, (r, (reason, n, rows)) in seen.items() if reason is not None}
    got = {r["payload_id"]: r["reason"] for r in jobs.quarantine_payloads(spark, tables_dir).collect()}
    assert got == exp

    # normalize_payloads
    exp = sorted((pid, r["series_id"], d, v) for pid, (r, (reason, n, rows)) in seen.items()
                 if reason is None for d, v in rows if not math.isnan(v))
    got = sorted((r[0], r[1], r[2], r[3]) for r in jobs.normalize_payloads(spark, tables_dir).collect()
                 if not math.isnan(r[3]))
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_summary_against_brute_force(spark, data_root, folder):
    from ratewise.jobs import requests as jobs
    tables_dir = _landed(data_root, folder)
    seen = _brute(spark, tables_dir)
    by_request = {}
    for pid, (r, (reason, n, rows)) in seen.items():
        by_request.setdefault(r["request_id"], []).append(reason is None)
    valid = {r["request_id"]: r for r in jobs.validate_requests(spark, tables_dir).collect()}
    exp = {}
    for rid, v in valid.items():
        e = exp.setdefault(v["run_id"], [v["mode_resolved"], 0, 0, 0, 0, 0])
        e[1] += 1
        if v["is_valid"]:
            e[2] += 1
            answers = by_request.get(rid)
            if answers is None:
                e[5] += 1
            elif any(answers):
                e[3] += 1
            else:
                e[4] += 1
    got = {r["run_id"]: [r["mode_resolved"], r["n_requests"], r["n_valid"], r["n_answered"], r["n_failed"],
                         r["n_unanswered"]] for r in jobs.run_summary(spark, tables_dir).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_normalize_equals_batch(spark, data_root, folder):
    from ratewise.jobs import requests as jobs
    from ratewise.jobs import streams
    tables_dir = _landed(data_root, folder)

    def rows(df):
        return sorted((r[0], r[1], r[2], "nan" if math.isnan(r[3]) else r[3]) for r in df.collect())

    assert rows(streams.stream_normalize_payloads(spark, tables_dir)) == rows(jobs.normalize_payloads(spark, tables_dir))


def test_answers_are_parsed_once_whatever_is_filtered(spark, made_up, capsys):
    for use in (P.normalize, P.api_values, P.quarantine, P.skipped, P.latest_answers):
        use(P.judge(made_up)).explain(True)
        plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2].partition("== Physical Plan ==")[0]
        assert plan.count("parseJson") == 1, use
