"""The fetch job with a recording transport instead of the network."""

import datetime as dt

from ratewise.operators import payloads as P
from ratewise.sources.http import fetch_payloads


def test_fetch_lands_answers_and_skips_inverted_ranges(spark):
    calls = []

    def transport(series_id, start, end):
        # Answers made up for the test.
        calls.append((series_id, start, end))
        if series_id == "FXDOWN":
            return None, None
        return 200, '{"observations": [{"d": "%s", "%s": {"v": "1.5"}}]}' % (start, series_id)

    requests = spark.createDataFrame(
        [(1, "FXAAABBB", dt.date(2024, 1, 2), dt.date(2024, 1, 5)),
         (2, "FXDOWN", dt.date(2024, 1, 2), dt.date(2024, 1, 5)),
         (3, "FXAAABBB", dt.date(2024, 1, 9), dt.date(2024, 1, 5))],
        "request_id long, series_id string, start_date date, end_date date")
    landed = fetch_payloads(requests, transport, parallelism=2).cache()
    got = {r["request_id"]: (r["http_status"], r["body"] is None) for r in landed.collect()}
    assert got == {1: (200, False), 2: (None, True)}
    rows = P.normalize(P.judge(landed)).collect()
    assert [(r["series_id"], r["observation_date"], r["value"]) for r in rows] == [("FXAAABBB", dt.date(2024, 1, 2), 1.5)]


def test_fetch_job_fetches_every_fetchable_range(spark, data_root):
    import os
    from ratewise.jobs import api
    from ratewise.jobs import requests as jobs
    tables_dir = os.path.join(data_root, "sf0.01")

    def transport(series_id, start, end):
        # A made-up answer with no observations.
        return 200, '{"observations": []}'

    landed = api.fetch_from_api(spark, tables_dir, transport=transport)
    n_inc = jobs.incremental_ranges(spark, tables_dir).filter("start_date <= end_date").count()
    n_bf = jobs.backfill_ranges(spark, tables_dir).filter("fetchable").count()
    assert landed.count() == n_inc + n_bf
    assert landed.filter("http_status = 200").count() == n_inc + n_bf
