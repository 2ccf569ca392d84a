"""Stream ingest and monthly upsert checked against direct computations."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from jobtide.functions.parse import normalize_date
from jobtide.jobs.clean import stream_first_seen_postings
from jobtide.operators.dedup import SOURCE_PRIORITY
from jobtide.plans.monthly_merge import merge_by_month, merged_closed_form, month_folder
from jobtide.sources.tables import read_table
from jobtide.streaming.first_seen import first_arrivals, run_first_seen_stream


def test_first_seen_stream_split_and_restart(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    raw = read_table(spark, base, "raw_postings")
    want = sorted(tuple(r) for r in first_arrivals(raw).collect())
    src = tempfile.mkdtemp(prefix="stream-src-")
    # Arrival order: files written in fetched_at order, several micro-batches.
    ordered = raw.withColumn("k", F.ntile(5).over(__import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("fetched_at", "record_id")))
    parts = [r.k for r in ordered.select("k").distinct().collect()]
    for k in sorted(parts)[:3]:
        ordered.where(F.col("k") == k).drop("k").write.mode("overwrite").parquet(os.path.join(src, f"part{k}"))
    root = tempfile.mkdtemp(prefix="stream-out-")
    target, ckpt = os.path.join(root, "t"), os.path.join(root, "c")
    # Files land flat in one folder so the stream source sees them as new files.
    flat = tempfile.mkdtemp(prefix="stream-flat-")
    def publish(k):
        import glob
        import shutil

        for i, f in enumerate(sorted(glob.glob(os.path.join(src, f"part{k}", "*.parquet")))):
            dst = os.path.join(flat, f"k{k}_{i}.parquet")
            shutil.copy(f, dst)
            # Distinct modification times make the arrival order explicit.
            stamp = 1_700_000_000 + 10 * k + i
            os.utime(dst, (stamp, stamp))

    for k in sorted(parts)[:3]:
        publish(k)
    run_first_seen_stream(spark, flat, raw.schema, target, ckpt)
    for k in sorted(parts)[3:]:
        ordered.where(F.col("k") == k).drop("k").write.mode("overwrite").parquet(os.path.join(src, f"part{k}"))
        publish(k)
    out = run_first_seen_stream(spark, flat, raw.schema, target, ckpt)
    got = sorted(tuple(r) for r in out.select("portal", "posting_key", "record_id", "fetched_at").collect())
    assert got == want
    keys = [(r[0], r[1]) for r in got]
    assert len(keys) == len(set(keys))


def test_monthly_merge_equals_closed_form(spark, data_root):
    from jobtide.jobs.clean import _latest
    from jobtide.operators.dedup import with_match_key
    from jobtide.operators.standardize import union_sources

    base = os.path.join(data_root, "sf0.01")
    files = read_table(spark, base, "batch_files")
    u = with_match_key(union_sources(_latest(spark, base)))
    months = files.select(F.col("file_name").alias("archivo_origen"), F.trunc("mtime", "month").alias("month"))
    rows = u.join(months, "archivo_origen")
    root = tempfile.mkdtemp(prefix="merge-")
    got = sorted(tuple(r) for r in merge_by_month(spark, rows, "month", root).collect())
    want = sorted(tuple(r) for r in merged_closed_form(rows, "month").collect())
    assert got == want
    again = sorted(tuple(r) for r in merge_by_month(spark, rows.unionByName(rows), "month", root + "-2").collect())
    assert again == want


def test_first_seen_stream_corrects_what_it_wrote_when_earlier_records_come_late(spark, tmp_path):
    time = dt.datetime(2026, 3, 1)
    rows = [(i, "jooble_x", f"k{i % 7}", None, time + dt.timedelta(hours=i // 2)) for i in range(60)] + [(60, "jooble_x", " ", None, time)]
    schema = "record_id long, batch_file string, id string, url string, fetched_at timestamp"
    frame = spark.createDataFrame(rows, schema)
    want = {tuple(r) for r in first_arrivals(frame).collect()}
    source, target, checkpoint = (str(tmp_path / n) for n in ("in", "out", "seen"))
    for k, start in enumerate(range(60, -1, -10)):  # the newest records come first
        frame.where(F.col("record_id").between(start, start + 9)).coalesce(1).write.mode("append").parquet(source)
        if k in (3, 6):  # two runs, one file at a time
            got = run_first_seen_stream(spark, source, frame.schema, target, checkpoint)
    assert {tuple(r) for r in got.select("portal", "posting_key", "record_id", "fetched_at").collect()} == want
    assert len(want) == got.count() == 7


def test_first_seen_stream_reads_a_folder_table_like_one_file(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(os.path.join(base, "raw_postings.parquet"))
    rows.repartition(4).write.parquet(str(tmp_path / "raw_postings.parquet"))
    one = {tuple(r) for r in stream_first_seen_postings(spark, base).collect()}
    assert one and {tuple(r) for r in stream_first_seen_postings(spark, str(tmp_path)).collect()} == one


def test_relative_dates_of_any_number(spark):
    texts = ["Hace 150000 días", "Hace 200000 horas", "Hace 99999999999 días"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(normalize_date(F.col("t"), "2026-08-01")).collect()
    day = dt.date(2026, 8, 1)
    assert [r[0] for r in rows] == [day - dt.timedelta(150000), day, None]


def test_monthly_merge_writes_only_what_enters(spark, tmp_path):
    may, june, july = (dt.date(2026, m, 1) for m in (5, 6, 7))
    low, high = (SOURCE_PRIORITY[k] for k in (-1, 0))
    # Made-up postings: key a returns from a higher portal in June and from a lower one in July.
    seen = [("a", 1, low, may), ("b", 2, high, may), ("a", 3, high, june), ("b", 4, high, june), ("a", 5, low, july), ("c", 6, low, july), ("", 7, high, july), ("d", 8, high, None)]
    rows = spark.createDataFrame(
        [(key, i, portal, "s", "f", i, month) for key, i, portal, month in seen],
        "match_key string, record_id long, fuente string, source_key string, archivo_origen string, row_ord long, month date",
    )
    root = str(tmp_path / "table")
    want = {("a", 3, high, june), ("b", 2, high, may), ("c", 6, low, july)}
    for _ in range(2):  # a second run changes nothing
        assert {tuple(r) for r in merge_by_month(spark, rows, "month", root).collect()} == want
        entered = {m: {r["record_id"] for r in spark.read.parquet(month_folder(root, m)).collect()} for m in (may, june, july)}
        assert entered == {may: {1, 2}, june: {3}, july: {6}}
    assert merge_by_month(spark, rows.where("false"), "month", str(tmp_path / "none")).count() == 0
