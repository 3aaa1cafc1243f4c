"""Fetch date ranges from the rates API on the executors.

Each request row ``(request_id, series_id, start_date, end_date)`` becomes one
GET of ``<base_url>/<series_id>?start_date=...&end_date=...``.  The requests
DataFrame is spread over ``parallelism`` partitions (the number of calls in
flight at once, a courtesy limit towards the API), and each partition calls
the API for its rows in Arrow batches through ``mapInPandas``.  Answers are
landed as rows with their status and body, never parsed here: judging and
normalization are separate Spark jobs, so a bad answer never fails a fetch.

Rows whose range is inverted are skipped, as there is nothing to fetch.  A
timeout or a connection error gives NULL status and body.  Task retries may
repeat a GET, which is safe for a read-only endpoint.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDED = ("payload_id long, request_id long, series_id string, start_date date, end_date date, "
          "fetched_at timestamp, http_status int, body string")

Transport = Callable[[str, str, str], "tuple[int | None, str | None]"]


def http_transport(base_url: str, timeout: float = 30.0) -> Transport:
    """A transport doing one HTTP GET per request row."""

    def get(series_id: str, start: str, end: str):
        query = urllib.parse.urlencode({"start_date": start, "end_date": end})
        url = f"{base_url.rstrip('/')}/{urllib.parse.quote(series_id, safe='')}?{query}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    return get


def fetch_payloads(requests: DataFrame, transport: Transport, parallelism: int = 4) -> DataFrame:
    """Land one answer row per fetchable request row.

    ``payload_id`` is derived from the request id and the fetch time, so
    a repeated fetch of one request lands as a new payload.
    """
    import pandas as pd

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                status, body = transport(row.series_id, row.start_date.isoformat(), row.end_date.isoformat())
                now = _dt.datetime.now(_dt.timezone.utc)
                out.append({
                    "payload_id": (int(row.request_id) * 1000003 + int(now.timestamp() * 1e6)) & ((1 << 63) - 1),
                    "request_id": int(row.request_id), "series_id": row.series_id,
                    "start_date": row.start_date, "end_date": row.end_date,
                    "fetched_at": pd.Timestamp(now), "http_status": status, "body": body})
            yield pd.DataFrame(out, columns=["payload_id", "request_id", "series_id", "start_date", "end_date",
                                             "fetched_at", "http_status", "body"])

    todo = (requests.select("request_id", "series_id", "start_date", "end_date")
            .filter(F.col("start_date") <= F.col("end_date"))
            .repartition(parallelism))
    return todo.mapInPandas(fetch, LANDED)
