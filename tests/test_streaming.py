"""Streaming jobs: a stop and restart from the checkpoint loses and double-counts nothing."""

import json
import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskmart.plans import orders
from riskmart.streaming import jobs, sinks
from riskmart.streaming.sources import table_stream


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _bag(df):
    return sorted(map(lambda r: tuple(r), df.collect()), key=repr)


ORDER_SCHEMA = "id bigint, customer_id bigint, eshop_id bigint, created_at string"


def test_order_intake_counts_survive_restart(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    run = jobs.StreamRun(target=f"{landing}/_out/table", checkpoint=f"{landing}/_out/ck")
    folder = f"{landing}/orders"
    os.makedirs(folder)
    # Made-up orders: order 1 lands twice, once in each batch; order 3 is late and has an offset.
    first = [(1, 10, 5, "2024-01-01 10:15:00"), (2, 11, 5, "2024-01-01 10:45:00.5"), (4, 12, None, "")]
    second = [(1, 10, 5, "2024-01-01 10:15:00"), (3, 12, 5, "2023-12-31T23:59:59+01:00"), (5, 13, 6, None)]
    _land(spark, first, ORDER_SCHEMA, folder, "b1")
    stream = jobs.order_intake_counts(table_stream(spark, f"{folder}/*", schema=spark.createDataFrame([], ORDER_SCHEMA).schema))
    jobs.start_counts(stream, run).awaitTermination()
    _land(spark, second, ORDER_SCHEMA, folder, "b2")
    stream = jobs.order_intake_counts(table_stream(spark, f"{folder}/*", schema=spark.createDataFrame([], ORDER_SCHEMA).schema))
    jobs.start_counts(stream, run).awaitTermination()
    got = jobs.current_table(spark, run, stream)
    expected = jobs.order_intake_counts(spark.createDataFrame(first + second, ORDER_SCHEMA))
    assert _bag(got) == _bag(expected)
    assert got.where(F.col("eshop_id") == 5).agg(F.sum("orders")).first()[0] == 3


POINTS_SCHEMA = "id bigint, customer_id bigint, created_at string, points string, price_limit string, available_limit string, description string"


def test_points_upserts_keep_highest_id_across_restart(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    run = jobs.StreamRun(target=f"{landing}/_out/table", checkpoint=f"{landing}/_out/ck")
    folder = f"{landing}/points"
    os.makedirs(folder)
    # Made-up points changes: the higher id for customer 7 arrives first; customer NULL is ignored.
    first = [(20, 7, "2024-01-02 00:00:00", "5", "100", "50", None), (1, 8, None, "1", "10", "10", None)]
    second = [(10, 7, "2024-01-03 00:00:00", "9", "100", "40", None), (2, 8, "2024-01-01 00:00:00", "2", "10", "9", None),
              (3, None, None, "0", "0", "0", None)]
    _land(spark, first, POINTS_SCHEMA, folder, "b1")
    schema = spark.createDataFrame([], POINTS_SCHEMA).schema
    jobs.start_upserts(jobs.points_changes_rows(table_stream(spark, f"{folder}/*", schema=schema)), run, ["customer_id"], jobs.POINTS_LATEST, jobs.POINTS_COLUMNS).awaitTermination()
    _land(spark, second, POINTS_SCHEMA, folder, "b2")
    jobs.start_upserts(jobs.points_changes_rows(table_stream(spark, f"{folder}/*", schema=schema)), run, ["customer_id"], jobs.POINTS_LATEST, jobs.POINTS_COLUMNS).awaitTermination()
    got = jobs.current_table(spark, run, None)
    expected = orders.latest_points_state(spark.createDataFrame(first + second, POINTS_SCHEMA))
    assert _bag(got.select(*jobs.POINTS_COLUMNS)) == _bag(expected.select(*jobs.POINTS_COLUMNS))


def test_streams_match_batch_on_tables(spark, sf_dir):
    from riskmart.plans.orders import latest_points_state_from

    got = jobs.points_state_upsert_stream_from(spark, sf_dir)
    assert _bag(got) == _bag(latest_points_state_from(spark, sf_dir))
    runs = spark.read.parquet(f"{sf_dir}/validator_runs.parquet")
    assert _bag(jobs.validator_run_stream_counts_from(spark, sf_dir)) == _bag(jobs.validator_run_counts(runs))


def _land_points(spark, folder, batches):
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        _land(spark, rows, POINTS_SCHEMA, folder, f"b{i}")


def _store_points(spark, folder, run):
    schema = spark.createDataFrame([], POINTS_SCHEMA).schema
    stream = jobs.points_changes_rows(table_stream(spark, f"{folder}/*", schema=schema, max_files_per_trigger=1))
    jobs.start_upserts(stream, run, ["customer_id"], jobs.POINTS_LATEST, jobs.POINTS_COLUMNS).awaitTermination()


def _points(i):
    """Made-up changes of one batch: customer 7 changes in every batch, one customer is new."""
    return [(100 + i, 7, None, str(i), "10", "5", None), (200 + i, 8 + i, None, "1", "1", "1", None)]


def test_parts_are_merged_and_old_readers_keep_theirs(spark, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_AFTER", 2)
    landing = tempfile.mkdtemp(prefix="landing-")
    run = jobs.StreamRun(target=f"{landing}/table", checkpoint=f"{landing}/ck")
    _land_points(spark, f"{landing}/points", [_points(0)])
    _store_points(spark, f"{landing}/points", run)
    reader = jobs.current_table(spark, run, None)
    before = _bag(reader)
    for i in range(1, 5):
        _land(spark, _points(i), POINTS_SCHEMA, f"{landing}/points", f"b{i}")
    _store_points(spark, f"{landing}/points", run)
    assert len(sinks.committed(spark, run.target)["parts"]) < 3
    assert _bag(reader) == before
    got = {r.customer_id: r.points for r in jobs.current_table(spark, run, None).collect()}
    assert got == {7: "4", **{8 + i: "1" for i in range(5)}}


def test_replaced_parts_go_once_readers_have_had_time(spark, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_AFTER", 1)
    monkeypatch.setattr(sinks, "KEEP_SECONDS", -1)
    landing = tempfile.mkdtemp(prefix="landing-")
    run = jobs.StreamRun(target=f"{landing}/table", checkpoint=f"{landing}/ck")
    _land_points(spark, f"{landing}/points", [_points(i) for i in range(4)])
    _store_points(spark, f"{landing}/points", run)
    assert [n for n in os.listdir(run.target) if n.startswith("part-")] == sinks.committed(spark, run.target)["parts"]
    assert jobs.current_table(spark, run, None).count() == 5


def test_new_checkpoint_over_an_old_table_loses_no_rows(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    _land_points(spark, f"{landing}/points", [_points(0), _points(1)])
    _store_points(spark, f"{landing}/points", jobs.StreamRun(f"{landing}/table", f"{landing}/ck1"))
    _land_points(spark, f"{landing}/later", [[(300, 99, None, "3", "1", "1", None)]])
    run = jobs.StreamRun(f"{landing}/table", f"{landing}/ck2")
    _store_points(spark, f"{landing}/later", run)
    assert {r.customer_id for r in jobs.current_table(spark, run, None).collect()} == {7, 8, 9, 99}


def test_stop_during_a_commit_leaves_the_table_before_it(spark, monkeypatch):
    landing = tempfile.mkdtemp(prefix="landing-")
    run = jobs.StreamRun(f"{landing}/table", f"{landing}/ck")
    _land_points(spark, f"{landing}/points", [_points(0)])
    _store_points(spark, f"{landing}/points", run)
    before = _bag(jobs.current_table(spark, run, None))
    _land(spark, _points(1), POINTS_SCHEMA, f"{landing}/points", "b1")

    def stopped(commit):
        raise RuntimeError("stopped while the commit file is open")

    with monkeypatch.context() as m:
        m.setattr(sinks, "json", SimpleNamespace(dumps=stopped, loads=json.loads))
        with pytest.raises(Exception, match="stopped while"):
            _store_points(spark, f"{landing}/points", run)
    assert _bag(jobs.current_table(spark, run, None)) == before
    _store_points(spark, f"{landing}/points", run)
    assert {r.customer_id: r.points for r in jobs.current_table(spark, run, None).collect()} == {7: "1", 8: "1", 9: "1"}


def test_command_line_stream_over_landing_folder(spark, sf_dir):
    from riskmart.__main__ import main
    from riskmart.streaming.sinks import read_snapshot

    landing = tempfile.mkdtemp(prefix="landing-")
    spark.read.parquet(f"{sf_dir}/points_changes.parquet").write.parquet(f"{landing}/points")
    out, ck = f"{landing}/state", f"{landing}/ck"
    main(["stream", "points-state", "--data", f"{landing}/points", "--out", out, "--checkpoint", ck])
    expected = orders.latest_points_state(spark.read.parquet(f"{sf_dir}/points_changes.parquet"))
    assert _bag(read_snapshot(spark, out).select(*jobs.POINTS_COLUMNS)) == _bag(expected.select(*jobs.POINTS_COLUMNS))


def _store_scores(spark, landing, run, runs, results):
    jobs.start_telco_upserts(
        table_stream(spark, f"{landing}/results/*", schema=results.schema), table_stream(spark, f"{landing}/runs/*", schema=runs.schema), run,
    ).awaitTermination()
    return jobs.current_table(spark, run, None).select(*jobs.TELCO_COLUMNS)


def test_phone_scores_whatever_lands_first(spark, sf_dir):
    results = spark.read.parquet(f"{sf_dir}/validator_results.parquet")
    runs = spark.read.parquet(f"{sf_dir}/validator_runs.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    run = jobs.StreamRun(target=f"{landing}/table", checkpoint=f"{landing}/ck")
    # Results of the even runs come before their runs, those of the odd runs after them.
    results.where("validator_set_result_id % 2 = 0").write.parquet(f"{landing}/results/b1")
    runs.where("id % 2 = 1").write.parquet(f"{landing}/runs/b1")
    assert _store_scores(spark, landing, run, runs, results).count() == 0
    runs.where("id % 2 = 0").write.parquet(f"{landing}/runs/b2")
    assert _store_scores(spark, landing, run, runs, results).count() > 0
    results.where("validator_set_result_id % 2 = 1").write.parquet(f"{landing}/results/b2")
    got = _store_scores(spark, landing, run, runs, results)
    assert _bag(got) == _bag(jobs.telco_score_upsert_stream_from(spark, sf_dir))


def _table_of_parts(spark, rows, schema, name):
    """A data folder whose table is a folder of two Parquet files."""
    data = tempfile.mkdtemp(prefix="data-")
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{data}/{name}.parquet")
    return data


def test_order_intake_of_a_table_in_parts(spark):
    # Made-up orders; order 1 is there twice.
    rows = [(1, 10, 5, "2024-01-01 10:15:00"), (1, 10, 5, "2024-01-01 10:15:00"), (2, 11, 5, "2024-01-01 10:45:00"), (3, 12, None, "")]
    data = _table_of_parts(spark, rows, ORDER_SCHEMA, "eshop_orders")
    assert {(r.eshop_id, str(r.hour), r.orders) for r in jobs.order_intake_stream_from(spark, data).collect()} == {(5, "2024-01-01 10:00:00", 2), (None, "None", 1)}


def test_points_state_of_a_table_in_parts(spark):
    # Made-up points changes of two customers.
    rows = [(i, i % 2, "2024-01-02 00:00:00", str(i), "100", "50", None) for i in range(9)]
    data = _table_of_parts(spark, rows, POINTS_SCHEMA, "points_changes")
    assert {(r.customer_id, r.change_id, r.points) for r in jobs.points_state_upsert_stream_from(spark, data).collect()} == {(0, 8, "8"), (1, 7, "7")}


def test_phone_scores_of_tables_in_parts(spark):
    # Made-up runs of two orders, each with a phone result.
    data = _table_of_parts(spark, [(i, f"{i % 2}", 1) for i in range(1, 7)], "id long, order_id string, state long", "validator_runs")
    results = [(i, "phone-04", "91", f'{{"telco_score": {i}.5}}') for i in range(1, 7)]
    results = spark.createDataFrame(results, "validator_set_result_id long, validator_slug string, validator_config_id string, computed_attrs string")
    results.repartition(2).write.parquet(f"{data}/validator_results.parquet")
    assert _bag(jobs.telco_score_upsert_stream_from(spark, data)) == [(0, 6, "Yes", 6.5), (1, 5, "Yes", 5.5)]


def test_run_counts_of_a_table_in_parts(spark):
    # Made-up runs on two days.
    rows = [("approve", 1, f"2024-01-0{1 + i % 2} 10:00:00") for i in range(5)]
    data = _table_of_parts(spark, rows, "validator_set_slug string, state long, created_at string", "validator_runs")
    assert [(str(r.day), r.runs) for r in jobs.validator_run_stream_counts_from(spark, data).orderBy("day").collect()] == [("2024-01-01", 3), ("2024-01-02", 2)]
