"""Round trips through files, streaming restarts and idempotent load merges."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from basketlab.plans import streams as streams_plan
from basketlab.streaming.keyed import KeyedTable, live_runs, read_keyed
from basketlab.streaming import invoices as streams
from basketlab.streaming import loads

# Made-up product names for the test, chosen to break naive CSV handling.
AWKWARD = ['MUG, BLUE', 'SIGN "RETRO"', '  SPACED  ', "NAÏVE TIN", "", "plain"]


def _lines(spark, rows):
    return spark.createDataFrame(rows, streams.INVOICE_SCHEMA)


def _row(inv, desc, day_text, loaded, qty=1):
    return (inv, "S1", desc, qty, f"{day_text} 9:00", day_text, 7, "France", loaded)


T0 = dt.datetime(2023, 1, 2, 10, 0)


def test_stream_staging_survives_restarts(spark, tmp_out):
    land = os.path.join(tmp_out, "land")
    sink, ck = os.path.join(tmp_out, "sink"), os.path.join(tmp_out, "ck")
    batches = [
        [_row("1", "TEA", "1/2/2023", T0), _row("1", "TEA", "1/2/2023", T0)],
        [_row("2", "MUG", "1/3/2023", T0 + dt.timedelta(days=1)), _row("3", None, "bad", T0)],
        [_row("4", "JAM", "12/1/2022", T0 + dt.timedelta(days=40))],
    ]
    for i, b in enumerate(batches):
        _lines(spark, b).coalesce(1).write.mode("append").parquet(os.path.join(land, f"f{i}"))
        stream = streams.invoice_stream(spark, land + "/*")
        streams.stage_invoices(stream, sink, ck).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == 5
    assert got.where(F.col("weekday").isNull()).count() == 1
    # A further run with nothing new adds nothing.
    streams.stage_invoices(streams.invoice_stream(spark, land + "/*"), sink, ck).awaitTermination()
    assert spark.read.parquet(sink).count() == 5


def test_basket_upsert_merges_late_lines_and_replays(spark, tmp_out):
    land = os.path.join(tmp_out, "land")
    table, ck = os.path.join(tmp_out, "table"), os.path.join(tmp_out, "ck")
    first = [_row("1", "TEA", "1/2/2023", T0), _row("2", None, "1/2/2023", T0)]
    late = [_row("1", "MUG", "1/2/2023", T0 + dt.timedelta(days=20)), _row("1", "TEA", "1/2/2023", T0)]
    for i, b in enumerate([first, late]):
        _lines(spark, b).coalesce(1).write.mode("append").parquet(os.path.join(land, f"f{i}"))
        streams.basket_upsert(streams.invoice_stream(spark, land + "/*"), table, ck).awaitTermination()
    got = {r.invoice_no: (r["items"], r.last_loaded_at) for r in streams.read_baskets(spark, table).collect()}
    assert got["1"][0] == ["MUG", "TEA"] and got["2"][0] == []
    assert streams.read_baskets(spark, table).count() == 2


def test_keyed_table_takes_batches_replays_and_restarts(spark, tmp_out):
    table = os.path.join(tmp_out, "table")

    def merge(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def batch(*rows):
        return spark.createDataFrame(list(rows), "k string, n bigint")

    def rows():
        return sorted(map(tuple, read_keyed(spark, table, merge).collect()), key=str)

    writer = KeyedTable(table, merge)
    writer.add(batch(("a", 1), ("b", 1), (None, 1)), 0)
    writer.add(batch(("a", 1), ("c", 1), (None, 1)), 1)
    want = [("a", 2), ("b", 1), ("c", 1), (None, 2)]
    assert rows() == want
    # A replay adds nothing, although this merge would count the rows again.
    writer.add(batch(("a", 1), ("c", 1), (None, 1)), 1)
    assert rows() == want
    # After a restart another writer goes on, beside a run that broke off.
    os.makedirs(os.path.join(table, "batches_0_9"))
    KeyedTable(table, merge).add(batch(("a", 1), ("c", 1), (None, 1)), 1)
    KeyedTable(table, merge).add(batch(("b", 5)), 2)
    assert rows() == [("a", 2), ("b", 6), ("c", 1), (None, 2)]


def test_small_batches_leave_a_large_keyed_table_untouched(spark, tmp_out):
    table = os.path.join(tmp_out, "table")

    def merge(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    writer = KeyedTable(table, merge)
    writer.add(spark.range(200_000).selectExpr("id k", "1L n"), 0)
    large = live_runs(spark, table)[0]
    for i in range(1, 12):
        writer.add(spark.range(i, i + 50).selectExpr("id k", "1L n"), i)
        assert live_runs(spark, table)[0] == large
    assert read_keyed(spark, table, merge).agg(F.count("*"), F.sum("n")).first()[:] == (200_000, 200_550)
    # Few runs are left, and folded ones have gone, but for those of the last batch.
    assert len(live_runs(spark, table)) < 6 and len(os.listdir(table)) < 10


def test_days_become_final_in_utc_whatever_the_session(spark, tmp_out):
    sink = os.path.join(tmp_out, "sink")
    # 2023-01-09 20:00 UTC is the next day in Tokyo, but the bound of 2 January has not passed.
    rows = [(dt.date(2023, 1, 2), "TEA", 1673294400), (dt.date(2023, 1, 1), "MUG", 1672600000)]
    spark.createDataFrame(rows, "day date, description string, s bigint").selectExpr("day", "description", "timestamp_seconds(s) last_loaded_at").write.parquet(sink)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r["day"] for r in streams.read_daily_products(spark, sink, final_only=True).collect()] == [dt.date(2023, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_product_line_counts_survive_a_restart(spark, tmp_out):
    land, sink, ck = (os.path.join(tmp_out, n) for n in ("land", "sink", "ck"))
    for i in range(2):
        rows = [_row("1", "TEA", "1/2/2023", T0), _row("2", None, "1/2/2023", T0), _row("3", "MUG", "1/2/2023", T0, None)]
        _lines(spark, rows).coalesce(1).write.parquet(os.path.join(land, f"f{i}"))
        streams.product_line_counts(streams.invoice_stream(spark, land), sink, ck).awaitTermination()
    assert sorted(map(tuple, streams.read_product_line_counts(spark, sink).collect()), key=str) == [
        ("MUG", 0),
        ("TEA", 2),
        (None, 2),
    ]


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_of_one_or_many_files(spark, tmp_out, parts):
    rows = [_row(str(i), "TEA", "1/2/2023", T0) for i in range(9)]
    _lines(spark, rows).repartition(parts).write.parquet(os.path.join(tmp_out, "invoice_lines.parquet"))
    assert streams_plan.stream_stage_invoices(spark, tmp_out).count() == 9
    single = next(f for f in os.listdir(os.path.join(tmp_out, "invoice_lines.parquet")) if f.endswith(".parquet") and f[0] != ".")
    source = streams.invoice_stream(spark, os.path.join(tmp_out, "invoice_lines.parquet", single))
    streams.stage_invoices(source, os.path.join(tmp_out, "one"), os.path.join(tmp_out, "ck")).awaitTermination()
    assert 0 < spark.read.parquet(os.path.join(tmp_out, "one")).count() <= 9


def test_daily_products_drop_late_lines(spark, tmp_out):
    land = os.path.join(tmp_out, "land")
    rows = [
        _row("1", "TEA", "1/2/2023", dt.datetime(2023, 1, 2, 12)),
        _row("2", "MUG", "1/2/2023", dt.datetime(2023, 1, 10, 0, 0)),
        _row("3", "JAM", "1/2/2023", dt.datetime(2023, 1, 10, 0, 0, 1)),
        _row("4", "TEA", "1/2/2023", dt.datetime(2023, 1, 3)),
        _row("5", None, "1/3/2023", dt.datetime(2023, 1, 3)),
    ]
    _lines(spark, rows).coalesce(1).write.parquet(os.path.join(land, "f0"))
    sink, ck = os.path.join(tmp_out, "sink"), os.path.join(tmp_out, "ck")
    streams.daily_products(streams.invoice_stream(spark, land + "/*"), sink, ck).awaitTermination()
    got = {r.day: r.products for r in streams.read_daily_products(spark, sink).collect()}
    assert got == {dt.date(2023, 1, 2): 2}
    assert [r.day for r in streams.read_daily_products(spark, sink, final_only=True).collect()] == [dt.date(2023, 1, 2)]


def test_days_become_final_and_a_wrong_future_day_blocks_nothing(spark, tmp_out):
    land, sink, ck, final = (os.path.join(tmp_out, n) for n in ("land", "sink", "ck", "final"))
    batches = [
        [_row("1", "TEA", "1/2/2023", dt.datetime(2023, 1, 2, 12)), _row("2", "TEA", "1/2/2032", dt.datetime(2023, 1, 2, 13))],
        [_row("3", "MUG", "1/2/2023", dt.datetime(2023, 1, 3, 12)), _row("4", "MUG", "1/9/2023", dt.datetime(2023, 1, 9, 12))],
        [_row("5", "JAM", "1/9/2023", dt.datetime(2023, 1, 11, 12))],
    ]
    for i, rows in enumerate(batches):
        _lines(spark, rows).coalesce(1).write.parquet(os.path.join(land, f"f{i}"))
        streams.daily_products(streams.invoice_stream(spark, land), sink, ck).awaitTermination()
        done = {r.day: r.products for r in streams.finalise_days(spark, sink, final).collect()}
        assert done == ({dt.date(2023, 1, 2): 2} if i == 2 else {})
    assert {r.day: r.products for r in streams.read_daily_products(spark, sink).collect()} == {
        dt.date(2023, 1, 2): 2,
        dt.date(2023, 1, 9): 2,
        dt.date(2032, 1, 2): 1,
    }


def test_load_merge_is_idempotent(spark, tmp_out):
    rows = [
        _row("1", "TEA", "1/2/2023", T0),
        _row("1", "TEA", "1/2/2023", T0),
        _row("2", None, "1/2/2023", T0 + dt.timedelta(days=1)),
        _row("3", "MUG", "1/3/2023", T0 + dt.timedelta(days=1)),
    ]
    lines = _lines(spark, rows)
    table, reg = os.path.join(tmp_out, "table"), os.path.join(tmp_out, "reg")
    day2 = (T0 + dt.timedelta(days=1)).date()
    assert loads.apply_loads(lines, table, reg, days=[day2]) == 2
    assert loads.apply_loads(lines, table, reg) == 1
    assert loads.apply_loads(lines, table, reg) == 0
    assert loads.apply_loads(lines, table, reg, days=[day2]) == 0
    assert loads.read_staged(spark, table).count() == 3
    # A later load of a day that was applied before brings one new line.
    later = lines.unionByName(_lines(spark, [_row("4", "JAM", "1/2/2023", T0 + dt.timedelta(hours=5))]))
    assert loads.apply_loads(later, table, reg) == 1
    assert loads.read_staged(spark, table).count() == 4
