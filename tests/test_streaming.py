"""Streaming jobs fed in several micro-batches end where the batch jobs end."""

import datetime as dt
import math
import os
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratewise import schemas
from ratewise.jobs import loading, models
from ratewise.jobs import requests as rjobs
from ratewise.operators import features as feat
from ratewise.operators import quality, staging
from ratewise.sinks import raw_table
from ratewise.streaming import apply_batches, features, freshness, normalize


def _tables(data_root):
    path = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no table set")
    return path


def _split(table, parts, folder, seed, order=None):
    """Write ``table`` as ``parts`` files, in shuffled row order unless ``order`` is given."""
    os.makedirs(folder)
    rng = np.random.default_rng(seed)
    idx = order if order is not None else rng.permutation(table.num_rows)
    for i, chunk in enumerate(np.array_split(idx, parts)):
        pq.write_table(table.take(chunk), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)  # file arrival order is modification-time order


def _rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()),
                  key=repr)


def test_features_stream_in_random_splits(spark, data_root, tmp_path):
    tables_dir = _tables(data_root)
    src = str(tmp_path / "raw")
    _split(pq.read_table(os.path.join(tables_dir, "rate_observations.parquet")), 5, src, seed=7)
    state = str(tmp_path / "state")
    features.features_stream(spark, src, state, str(tmp_path / "ck"), n_buckets=8, max_files_per_trigger=1)
    assert _rows(features.read_features(spark, state)) == _rows(models.features(spark, tables_dir))


def test_freshness_stream_in_random_splits(spark, data_root, tmp_path):
    tables_dir = _tables(data_root)
    src = str(tmp_path / "raw")
    _split(pq.read_table(os.path.join(tables_dir, "rate_observations.parquet")), 4, src, seed=3)
    state = str(tmp_path / "state")
    freshness.freshness_stream(spark, src, state, str(tmp_path / "ck"), max_files_per_trigger=1)
    assert _rows(freshness.verdict(spark, state)) == _rows(models.read_observations(spark, tables_dir)
                                                           .transform(quality.freshness))


def test_normalize_stream_with_repeat_deliveries(spark, data_root, tmp_path):
    tables_dir = _tables(data_root)
    table = pq.read_table(os.path.join(tables_dir, "rate_payloads.parquet"))
    rng = np.random.default_rng(5)
    order = np.concatenate([rng.permutation(table.num_rows), rng.choice(table.num_rows, 6)])
    src = str(tmp_path / "payloads")
    _split(table, 3, src, seed=5, order=order)
    out = str(tmp_path / "out")
    normalize.normalize_stream(spark, src, out, str(tmp_path / "ck"))
    assert _rows(normalize.read_rows(spark, out)) == _rows(rjobs.normalize_payloads(spark, tables_dir))


def test_apply_stream_batches_in_load_order(spark, data_root, tmp_path):
    tables_dir = _tables(data_root)
    table = pq.read_table(os.path.join(tables_dir, "stage_batches.parquet"))
    df = table.select(["batch_id", "ingested_at"]).to_pandas()
    order = df.sort_values(["ingested_at", "batch_id"], kind="stable").index.to_numpy()
    batch_ids = df["batch_id"].to_numpy()[order]
    # Cut only between batches, so each batch arrives whole.
    cuts = [i for i in range(1, len(order)) if batch_ids[i] != batch_ids[i - 1]]
    picks = [cuts[len(cuts) // 4], cuts[len(cuts) // 2], cuts[3 * len(cuts) // 4]]
    src = str(tmp_path / "stage")
    os.makedirs(src)
    for i, chunk in enumerate(np.split(order, picks)):
        pq.write_table(table.take(chunk), os.path.join(src, f"part-{i:03d}.parquet"))
        time.sleep(0.05)
    run = str(tmp_path / "run")
    path = loading.raw_of_run(spark, run, tables_dir)
    apply_batches.apply_stream(spark, src, path, f"{run}/log", f"{run}/ck", max_files_per_trigger=1)
    assert _rows(raw_table.read(spark, path)) == _rows(loading.replay_stage_batches(spark, tables_dir))


def test_apply_stream_merges_rows_it_worked_out_once(spark, tmp_path, monkeypatch):
    """The merge reads its batch several times, so it gets written rows, not the work on all staged ones."""
    day, first, second = dt.date(2026, 3, 2), dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)
    staged = [(1, "A", day, 1.0, first, "s"), (2, "A", day, 2.0, second, "s"), (2, "A", day, 2.0, second, "s"),
              (3, "B", day, 3.0, second, "s"), (3, "B", day, 4.0, second, "s"), (3, "C", day, 5.0, second, "s")]
    spark.createDataFrame(staged, schemas.STAGE_BATCHES).write.parquet(str(tmp_path / "stage"))
    upsert, read = raw_table.upsert, []
    monkeypatch.setattr(raw_table, "upsert", lambda s, path, batch: read.extend(batch.inputFiles()) or upsert(s, path, batch))
    apply_batches.apply_stream(spark, str(tmp_path / "stage"), str(tmp_path / "raw"), str(tmp_path / "log"), str(tmp_path / "ck"))
    assert read and all("/log/winners/" in f for f in read)
    assert [tuple(r)[:3] for r in raw_table.read(spark, str(tmp_path / "raw")).collect()] == [("A", day, 2.0)]
    listed = spark.read.parquet(str(tmp_path / "log" / "rejected")).collect()
    assert [(r.batch_id, r.series_id, r.n_rows, r.n_values) for r in listed] == [(3, "B", 2, 2)]


def test_replay_restart_applies_each_batch_once(spark, data_root, tmp_path):
    from pyspark.sql import functions as F
    from ratewise.plans import replay
    from ratewise.sources.tables import read_table
    tables_dir = _tables(data_root)
    stage = read_table(spark, tables_dir, "stage_batches")
    cut = stage.selectExpr("percentile_approx(ingested_at, 0.5)").collect()[0][0]
    run = str(tmp_path / "run")
    path = loading.raw_of_run(spark, run, tables_dir)
    replay.apply_batches(spark, path, stage.filter(F.col("ingested_at") <= F.lit(cut)), f"{run}/log")
    replay.apply_batches(spark, path, stage, f"{run}/log")   # picks up the rest only
    replay.apply_batches(spark, path, stage, f"{run}/log")   # nothing left to apply
    applied = spark.read.parquet(f"{run}/log/applied")
    assert applied.count() == applied.select("batch_id").distinct().count()
    assert _rows(raw_table.read(spark, path)) == _rows(loading.replay_stage_batches(spark, tables_dir))


def test_features_stream_keeps_untouched_series_of_a_bucket(spark, data_root, tmp_path):
    import pyarrow.compute as pc
    tables_dir = _tables(data_root)
    table = pq.read_table(os.path.join(tables_dir, "rate_observations.parquet"))
    series = sorted(s for s in set(table.column("series_id").to_pylist()) if s is not None)
    src = str(tmp_path / "raw")
    os.makedirs(src)
    rest = table.filter(pc.invert(pc.is_in(table.column("series_id"), value_set=__import__("pyarrow").array(series))))
    parts = [table.filter(pc.equal(table.column("series_id"), s)) for s in series] + [rest]
    # Late rows: the first half of the first series arrives again at the end.
    parts.append(parts[0].slice(0, parts[0].num_rows // 2))
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(src, f"part-{i:03d}.parquet"))
        time.sleep(0.05)
    state = str(tmp_path / "state")
    features.features_stream(spark, src, state, str(tmp_path / "ck"), n_buckets=1, max_files_per_trigger=1)
    assert _rows(features.read_features(spark, state)) == _rows(models.features(spark, tables_dir))


def test_features_stream_renews_only_altered_years(spark, tmp_path):
    """A new day leaves the files of earlier years alone; a late day in a sparse series alters rows years later."""
    day, stamp = lambda k, gap: dt.date(2010, 1, 5) + dt.timedelta(days=k * gap), dt.datetime(2026, 6, 1)
    rows = [("DAILY", day(k, 1), float(k % 17), stamp, "s") for k in range(1500)]
    rows += [("SPARSE", day(k, 150), float(k * k % 23), stamp, "s") for k in range(30)]
    loads = [[r for k, r in enumerate(rows) if k not in (1499, 1505)], [rows[1499]], [rows[1505]]]
    src, state, files = tmp_path / "raw", tmp_path / "state", []
    src.mkdir()
    for k, load in enumerate(loads):
        columns = list(zip(*load))
        types = [pa.string(), pa.date32(), pa.float64(), pa.timestamp("us", "UTC"), pa.string()]
        pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, types)], schemas.RAW.fieldNames()), src / f"{k}.parquet")
        features.features_stream(spark, str(src), str(state), str(tmp_path / "ck"), n_buckets=1)
        files.append({str(p.relative_to(state)) for p in (state / "features").rglob("*.parquet")})
    changed = lambda a, b: {int(f.split("obs_year=")[1][:4]) for f in a ^ b}
    assert changed(files[0], files[1]) == {2014}  # the day and the rows after it; the sparse series has some in later years
    assert changed(files[1], files[2]) >= {2012, 2017} and 2010 not in changed(files[1], files[2])
    whole = staging.latest_per_key(staging.staging(spark.read.schema(schemas.RAW).parquet(str(src))))
    assert _rows(features.read_features(spark, str(state))) == _rows(feat.features(whole))
