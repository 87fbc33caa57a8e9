"""Job-level properties: approximate answers within bounds, CSV format, restart and upsert semantics."""

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from crimpstat.operators.typed import blocked_main_log
from crimpstat.plans import accounting, snapshots, spc
from crimpstat.plans.accounting import accounting_tables
from crimpstat.sinks.booking_csv import read_booking_csv, write_booking_csv
from crimpstat.sources.tables import read_main_log, read_workbooks


def test_approx_distinct_contacts(spark, medium_dir):
    approx = {r.line: (r.approx_contacts, r.samples)
              for r in accounting.approx_distinct_contacts_per_line(spark, medium_dir).collect()}
    samples = accounting_tables(read_main_log(spark, medium_dir)).samples
    exact = {r.line: (r.n, r.samples) for r in samples.groupBy("line").agg(
        F.count_distinct("contact").alias("n"), F.count(F.lit(1)).alias("samples")).collect()}
    assert set(approx) == set(exact)
    for line, (n, s) in exact.items():
        a, s2 = approx[line]
        assert s2 == s
        assert a == n if n < 50 else abs(a - n) <= 0.05 * n


def test_approx_quantiles(spark, small_dir):
    got = spc.approx_reading_quantiles(spark, small_dir).collect()
    rows = blocked_main_log(read_main_log(spark, small_dir)).filter(
        F.col("block").isNotNull() & (F.col("n_readings") > 0) & F.col("started_at").isNotNull())
    readings = rows.select(*["line", "block", "wire_type", "cross_section"], F.explode(
        F.array_compact(F.array("h_pull", "h_micro", "h_visual"))).alias("v"))
    by_series = {}
    for r in readings.collect():
        by_series.setdefault((r.line, r.block, r.wire_type, r.cross_section), []).append(r.v)
    assert len(got) == len(by_series)
    for r in got:
        values = sorted(by_series[(r.line, r.block, r.wire_type, r.cross_section)])
        n = len(values)
        assert r.readings == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert v in values
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_booking_csv_format(spark):
    # Made-up booking rows: a null contact, separators and quotes inside fields.
    rows = [("K1", 9, "1, 2"), (None, 6, "3"), ("K;2", 3, 'HPC "A"')]
    df = spark.createDataFrame(rows, "contact string, pieces long, lines string")
    folder = write_booking_csv(df, os.path.join(tempfile.mkdtemp(), "csv"))
    parts = [p for p in os.listdir(folder) if p.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), "rb") as fh:
        raw = fh.read()
    assert raw.startswith("﻿PN;Sztuki;Linie\n".encode("utf-8"))
    lines = raw.decode("utf-8-sig").splitlines()
    assert lines[1:] == ["K1;9;1, 2", ";6;3", '"K;2";3;"HPC ""A"""']
    back = {(r.contact, r.pieces, r.lines) for r in read_booking_csv(spark, folder).collect()}
    assert back == set(rows)


def test_incremental_restart(spark, small_dir):
    raw = read_main_log(spark, small_dir)
    books = read_workbooks(spark, small_dir)
    state = tempfile.mkdtemp(prefix="incr-")
    assert snapshots.run_incremental_accounting(spark, raw, books, state, batches=3, max_batches=1) == 1
    first = snapshots.read_incremental_orders(spark, state)
    # A run that stopped after writing a batch's orders, before recording its sources.
    first.write.parquet(f"{state}/orders/batch=1")
    assert snapshots.read_incremental_orders(spark, state).count() == first.count()
    assert snapshots.run_incremental_accounting(spark, raw, books, state, batches=3) > 0
    assert snapshots.run_incremental_accounting(spark, raw, books, state, batches=3) == 0
    got = snapshots.read_incremental_orders(spark, state)
    want = accounting_tables(raw).orders
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_log_is_read_once_for_all_batches(spark, small_dir):
    log = read_main_log(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            rows_read.add(part.num_rows)
            yield part

    raw = log.mapInArrow(counted, log.schema)
    state = tempfile.mkdtemp(prefix="incr-")
    assert snapshots.run_incremental_accounting(spark, raw, read_workbooks(spark, small_dir), state, batches=3) >= 3
    # Once to find the new sources, once to lay out their rows.
    assert rows_read.value == 2 * log.count()


def test_upsert_order_and_idempotence(spark, small_dir):
    uploads = snapshots.upload_orders(spark, small_dir).drop("batch").cache()
    ids = [r.source_id for r in uploads.select("source_id").distinct().collect()]
    random.Random(3).shuffle(ids)
    target = None
    for sid in ids + ids[:2]:   # any order, and two uploads applied twice
        target = snapshots.merge_uploads(target, uploads.filter(F.col("source_id") == sid))
        target = target.cache()
    once = snapshots.merge_uploads(None, uploads)
    assert target.exceptAll(once).count() == 0 and once.exceptAll(target).count() == 0
