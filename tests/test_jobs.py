"""Jobs that write tables: reruns change nothing, streams end where batch reports do."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from conftest import frame, rows_of

from kitmetrics import sinks
from kitmetrics.jobs import refresh, review
from kitmetrics.plans import boxcount, forecast, margin
from kitmetrics.sources import ingest
from kitmetrics.sources.schemas import SCHEMAS
from kitmetrics.sources.tables import load, table_path
from kitmetrics.streaming import totals


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_forecast_ingest_quarantines_and_is_rerunnable(spark, base, tmp_path):
    src = table_path(base, "forecast_lines")
    first = ingest.ingest_forecast_lines(spark, src, str(tmp_path / "t"), str(tmp_path / "q"))
    once = rows_of(first)
    again = rows_of(ingest.ingest_forecast_lines(spark, src, str(tmp_path / "t"), str(tmp_path / "q")))
    assert once == again
    raw = load(spark, base, "forecast_lines")
    valid = raw.where(ingest.forecast_line_is_valid())
    assert len(once) == valid.distinct().count()
    schema = raw.schema.add("source_file", "string")
    quarantined = spark.read.schema(schema).parquet(str(tmp_path / "q")).count()
    assert quarantined == raw.count() - valid.count()


def test_order_recipe_upsert_keeps_one_row_per_line(spark, base, tmp_path):
    src = table_path(base, "box_recipes")
    out = ingest.ingest_order_recipes(spark, src, str(tmp_path / "t"), str(tmp_path / "q"))
    n = out.count()
    assert n == out.select("recipe_line_id").distinct().count()
    assert n == load(spark, base, "box_recipes").select("recipe_line_id").distinct().count()
    before = rows_of(out)
    rerun = ingest.ingest_order_recipes(spark, src, str(tmp_path / "t"), str(tmp_path / "q"))
    assert rows_of(rerun) == before


def test_cost_upload_upsert_replaces_a_reloaded_posting(spark, base, tmp_path):
    src = table_path(base, "cost_uploads")
    table = str(tmp_path / "t")
    first = rows_of(ingest.ingest_cost_uploads(spark, src, table, str(tmp_path / "q")))
    second = rows_of(ingest.ingest_cost_uploads(spark, src, table, str(tmp_path / "q")))
    assert first == second
    assert len(first) == load(spark, base, "cost_uploads").count()


def test_order_kpi_stream_matches_batch_and_resumes(spark, base, tmp_path):
    src = table_path(base, "box_recipes")
    args = (str(tmp_path / "kpis"), str(tmp_path / "ck"))
    streamed = rows_of(totals.order_margin_stream(spark, src, *args))
    batch = margin.margin_kpis(load(spark, base, "box_recipes"))
    assert len(streamed) == batch.count()
    for a, b in zip(streamed, rows_of(batch)):
        assert a[:4] == b[:4] and all(x == pytest.approx(y) for x, y in zip(a[4:], b[4:]))
    assert rows_of(totals.order_margin_stream(spark, src, *args)) == streamed


def test_box_count_stream_matches_batch_sums(spark, base, tmp_path):
    src = table_path(base, "box_counts")
    streamed = totals.box_counts_stream(spark, src, str(tmp_path / "t"), str(tmp_path / "ck"))
    bc = load(spark, base, "box_counts")
    expected = bc.groupBy("source", "week", "entity").sum("box_count", "kit_count")
    assert rows_of(streamed) == rows_of(expected)


def test_cost_upload_stream_counts_postings_once(spark, base, tmp_path):
    src = table_path(base, "cost_uploads")
    streamed = totals.cost_uploads_stream(spark, src, str(tmp_path / "t"), str(tmp_path / "ck"))
    assert streamed.groupBy().sum("postings").first()[0] == load(spark, base, "cost_uploads").count()


def test_review_job_rerun_gives_the_same_tables(spark, base, tmp_path):
    first = rows_of(review.box_count_review_job(spark, base, str(tmp_path)))
    second = rows_of(review.box_count_review_job(spark, base, str(tmp_path)))
    assert first == second
    recon = boxcount.box_count_reconciliation(load(spark, base, "box_counts"))
    written = [r for r in first if r[0] == "box_count_reconciliation"]
    assert sum(r[2] for r in written) == recon.count()


def test_refresh_lists_touched_weeks_and_rewrites_only_them(spark, base, tmp_path):
    touched = refresh.refresh_reports(spark, base, str(tmp_path), since=refresh.DEFAULT_LAST_REFRESH)
    rows = touched.collect()
    assert rows and all(r.tables == sorted(set(r.tables)) and r.new_rows > 0 for r in rows)
    written = spark.read.parquet(str(tmp_path / "box_count_review" / "box_count_reconciliation"))
    weeks = {r.week for r in rows}
    assert {r.week for r in written.select("week").distinct().collect()} <= weeks


def _posting(i, week, value, day):
    return dict(posting_id=i, week=week, entity="AU", slot=1, dc="Sydney", persons=2,
                cost_type="Direct", cost_center="Ingredients", cost_value=value,
                uploaded_at=datetime(2025, 9, day))


def _load_postings(spark, folder, name, rows):
    path = f"{folder}/{name}.parquet"
    frame(spark, "cost_uploads", rows).write.parquet(path)
    out = ingest.ingest_cost_uploads(spark, path, f"{folder}/table", f"{folder}/quarantine")
    return rows_of(out, "posting_id", "week", "cost_value")


def test_later_loads_keep_earlier_rows(spark, tmp_path):
    first = [_posting(1, "2025-W20", 5, 1), _posting(2, "2025-W21", 6, 1)]
    _load_postings(spark, tmp_path, "a", first)
    got = _load_postings(spark, tmp_path, "b", [_posting(3, "2025-W20", 7, 2)])
    assert [x[0] for x in got] == [1, 2, 3]
    # Posting 2 moves to another week and leaves its old one empty.
    got = _load_postings(spark, tmp_path, "c", [_posting(2, "2025-W22", 8, 3)])
    assert [(i, w) for i, w, _ in got] == [(1, "2025-W20"), (2, "2025-W22"), (3, "2025-W20")]
    # An old file again brings nothing old back.
    assert _load_postings(spark, tmp_path, "d", first) == got


def test_a_stopped_replacement_is_finished_by_the_next_load(spark, tmp_path, monkeypatch):
    _load_postings(spark, tmp_path, "a", [_posting(1, "2025-W20", 5, 1)])
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "finish_replacement", lambda *args: None)
        _load_postings(spark, tmp_path, "b", [_posting(2, "2025-W20", 6, 2)])
    got = _load_postings(spark, tmp_path, "c", [_posting(3, "2025-W21", 7, 3)])
    assert [x[0] for x in got] == [1, 2, 3]


def test_stream_with_one_file_a_batch_keeps_all_totals(spark, tmp_path):
    folder = tmp_path / "in"
    for i in (1, 2, 3):
        rows = [_posting(i, "2025-W20", i, i), _posting(10 + i, f"2025-W3{i}", i, i)]
        frame(spark, "cost_uploads", rows).coalesce(1).write.mode("append").parquet(str(folder))
    out = totals.cost_uploads_stream(spark, str(folder), str(tmp_path / "t"), str(tmp_path / "c"),
                                     files_per_batch=1)
    assert rows_of(out, "week", "postings", "cost_value") == [
        ("2025-W20", 3, 6.0), ("2025-W31", 1, 1.0), ("2025-W32", 1, 2.0), ("2025-W33", 1, 3.0)]


def test_a_running_stream_can_be_read_and_stopped(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "t")
    rows = [dict(source="a", week="2025-W20", entity="AU", kit_count=2, box_count=1)]
    frame(spark, "box_counts", rows).write.parquet(source)
    query = totals.box_counts_stream(spark, source, table, str(tmp_path / "c"), available_now=False)
    try:
        sinks.read_table(spark, table, totals.BOX_COUNT_TOTALS).count()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(sinks.read_table(spark, table, totals.BOX_COUNT_TOTALS)) == [("a", "2025-W20", "AU", 1, 2)]


def test_a_report_drops_weeks_that_no_longer_have_rows(spark, base, tmp_path):
    counts = load(spark, base, "box_counts")
    kept = [row[0] for row in counts.select("week").distinct().orderBy("week").limit(3).collect()]
    for name, rows in (("all", counts), ("few", counts.where(counts.week.isin(kept)))):
        rows.write.parquet(str(tmp_path / name / "box_counts.parquet"))
        done = review.box_count_review_job(spark, str(tmp_path / name), str(tmp_path / "out"))
        weeks = {row["week"] for row in done.collect()}
    assert weeks == set(kept)


def test_a_late_posting_changes_the_margins_of_its_week_only(spark, base, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    names = [f[:-8] for f in os.listdir(base) if f[:-8] in SCHEMAS]
    for name in names:
        if name not in ("cost_uploads", "forecast_issues"):
            (folder / f"{name}.parquet").parent.mkdir(exist_ok=True)
            os.symlink(table_path(base, name), folder / f"{name}.parquet")
    frame(spark, "forecast_issues", []).write.parquet(str(folder / "forecast_issues.parquet"))
    postings = load(spark, base, "cost_uploads")
    postings.write.parquet(str(folder / "cost_uploads.parquet"))
    before = {r.order_line_items_id: r for r in review.cost_allocation_job(spark, str(folder), out).collect()}
    kit = spark.read.parquet(f"{out}/cost_allocation/kits_shipped").where("total_kits > 0").first()
    late = _posting(10**9, kit.week, 1000, 1) | dict(
        entity=kit.entity, slot=kit.slot, dc=kit.dc, persons=kit.box_size, uploaded_at=datetime(2030, 1, 1))
    frame(spark, "cost_uploads", [late]).write.mode("append").parquet(str(folder / "cost_uploads.parquet"))
    # A report still holds rows of two weeks, though its input has none any more.
    errors = forecast.price_error_by_entity(load(spark, str(folder), "forecast_issues"))
    old = spark.createDataFrame([(kit.week, kit.entity), ("2001-W01", kit.entity)], "week string, entity string")
    report = f"{out}/forecast_review/price_error_by_entity"
    sinks.write_table(errors.unionByName(old, allowMissingColumns=True), report)
    touched = refresh.refresh_reports(spark, str(folder), out, since=datetime(2029, 1, 1, tzinfo=timezone.utc)).collect()
    assert [(r.week, r.entity, r.new_rows) for r in touched] == [(kit.week, kit.entity, 1)]
    after = spark.read.parquet(f"{out}/cost_allocation/order_line_margin").collect()
    assert len(after) == len(before)
    changed = {r.week for r in after
               if r.box_cost != pytest.approx(before[r.order_line_items_id].box_cost)}
    assert changed == {kit.week}
    assert [r.week for r in sinks.read_table(spark, report, errors.schema).collect()] == ["2001-W01"]


def test_rows_staged_before_a_stop_are_left_out(spark, tmp_path):
    source, table = str(tmp_path / "lines"), str(tmp_path / "t")
    key = {"entity": "AU", "slot": 1, "recipe_size": 2, "week": "2025-W20"}
    rows = [key | {"version": v, "sku_code": f"S{i}"} for v in ("v3", "") for i in range(3)]
    frame(spark, "forecast_lines", rows).write.parquet(source)
    args = (table, str(tmp_path / "q"))
    first = rows_of(ingest.ingest_forecast_lines(spark, source, *args), "version", "sku_code")
    assert first == sorted((r["version"], r["sku_code"]) for r in rows)
    # a stop while staging leaves some files and no mark of success
    part = spark.read.parquet(table).limit(1)
    part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").mode("overwrite").parquet(
        f"{table}_staged")
    more = str(tmp_path / "more")
    frame(spark, "forecast_lines", [key | {"version": "", "sku_code": "S9"}]).write.parquet(more)
    found = rows_of(ingest.ingest_forecast_lines(spark, more, *args), "version", "sku_code")
    assert found == sorted([*first, ("", "S9")])


def test_cost_allocation_of_chosen_weeks_forgets_costs_that_are_gone(spark, base, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    for name in ("box_recipes", "order_boxes", "cost_uploads"):
        load(spark, base, name).write.parquet(str(folder / f"{name}.parquet"))
    review.cost_allocation_job(spark, str(folder), out)
    week = spark.read.parquet(f"{out}/cost_allocation/kit_unit_cost").first().week
    load(spark, base, "cost_uploads").where(F.col("week") != week).write.mode("overwrite").parquet(
        str(folder / "cost_uploads.parquet"))
    partly = rows_of(review.cost_allocation_job(spark, str(folder), out, [week]))
    whole = review.cost_allocation_job(spark, str(folder), str(tmp_path / "whole"))
    assert partly == rows_of(whole.where(F.col("week") == week))
