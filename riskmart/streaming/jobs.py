"""The streaming jobs.

* ``validator_run_counts``: runs per slug, state and day; late runs count in their own day.
* ``order_intake_counts``: distinct orders per shop and creation hour; seen order ids are kept
  in the deduplication state across batches and restarts.
* ``telco_score_upserts``: current phone-operator score per order, from the newest run.
* ``points_state_upserts``: latest points state per customer, by highest change id.

Counts use Spark's stateful aggregation in complete mode: the state holds one row per group
(slug x state x day, shop x hour), which grows with the calendar, not with the row volume.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.parsing import read_timestamp
from riskmart.plans.validation import counted_runs, phone_results, telco_score_of
from riskmart.session import checkpoint_root
from riskmart.streaming.sinks import KeyedUpsert, ReplaceTable, read_snapshot
from riskmart.streaming.sources import table_stream


@dataclass
class StreamRun:
    target: str
    checkpoint: str


def new_run(spark: SparkSession, job: str) -> StreamRun:
    base = f"{checkpoint_root(spark)}/streams/{job}/{uuid.uuid4().hex}"
    return StreamRun(target=f"{base}/table", checkpoint=f"{base}/checkpoint")


def hour_of(ts) -> F.Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def validator_run_counts(runs: DataFrame) -> DataFrame:
    day = F.to_date(read_timestamp(F.col("created_at")))
    return runs.groupBy("validator_set_slug", "state", day.alias("day")).agg(F.count(F.lit(1)).alias("runs"))


def order_intake_counts(orders: DataFrame) -> DataFrame:
    hour = hour_of(read_timestamp(F.col("created_at")))
    return orders.dropDuplicates(["id"]).groupBy("eshop_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("orders"))


TELCO_COLUMNS = ["order_id", "run_id", "telco_consent", "telco_score"]
TELCO_LATEST = ["run_id", "telco_score"]
POINTS_COLUMNS = ["customer_id", "change_id", "created_at", "points", "price_limit", "available_limit"]
POINTS_LATEST = ["change_id"]


def telco_pieces(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Both halves of a score under their run id: orders of live runs, and phone scores."""
    orders = counted_runs(runs).select(
        F.lit(True).alias("is_run"), F.col("id").alias("run_id"), F.col("order_key").alias("order_id"), F.lit(None).cast("double").alias("telco_score"),
    )
    scores = phone_results(results).select(
        F.lit(False).alias("is_run"), F.col("validator_set_result_id").alias("run_id"), F.lit(None).cast("bigint").alias("order_id"),
        telco_score_of(F.col("computed_attrs")).alias("telco_score"),
    )
    return orders.unionByName(scores).where(F.col("run_id").isNotNull())


def telco_candidates(pieces: DataFrame) -> DataFrame:
    """Every live run of an order that has a phone result, with the greatest score of the run."""
    scores = pieces.where(~F.col("is_run")).groupBy("run_id").agg(F.max("telco_score").alias("telco_score"))
    return pieces.where("is_run").select("run_id", "order_id").join(scores, "run_id").select(
        "order_id", "run_id", F.when(F.col("telco_score").isNotNull(), "Yes").otherwise("No").alias("telco_consent"), "telco_score",
    )


class TelcoUpsert:
    """foreachBatch sink for the pieces of phone scores.

    Runs and results land in any order, so each piece is first stored by run id (in ``by_run``
    inside the target folder).  Then the runs that the batch touches are put together from all
    that has landed of them, and their scores go into the table of orders.  Only the batch's range
    of run ids is read back.
    """

    def __init__(self, target: str):
        self.by_run = KeyedUpsert(f"{target}/by_run", ["is_run", "run_id", "order_id"], ["telco_score"], ["is_run", "run_id", "order_id", "telco_score"])
        self.by_order = KeyedUpsert(target, ["order_id"], TELCO_LATEST, TELCO_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.by_run(batch, batch_id)
            ends = batch.agg(F.min("run_id").alias("first"), F.max("run_id").alias("last")).first()
            landed = read_snapshot(batch.sparkSession, self.by_run.target).where(F.col("run_id").between(ends["first"], ends["last"]))
            touched = landed.join(batch.select("run_id").distinct(), "run_id", "left_semi")
            self.by_order(telco_candidates(touched), batch_id)
        finally:
            batch.unpersist()


def points_changes_rows(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("id").alias("change_id"), "created_at", "points", "price_limit", "available_limit"
    )


def _trigger(w, trigger_once: bool, interval: str):
    return w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime=interval)


def start_counts(stream: DataFrame, run: StreamRun, trigger_once: bool = True, interval: str = "1 minute"):
    """Start a complete-mode count stream whose stored table is replaced after each batch."""
    w = stream.writeStream.outputMode("complete").foreachBatch(ReplaceTable(run.target)).option("checkpointLocation", run.checkpoint)
    return _trigger(w, trigger_once, interval).start()


def start_upserts(stream: DataFrame, run: StreamRun, key, latest, columns, trigger_once: bool = True, interval: str = "1 minute"):
    """Start an append stream merged into the stored table keyed by ``key`` after each batch."""
    sink = KeyedUpsert(run.target, key, latest, columns)
    w = stream.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", run.checkpoint)
    return _trigger(w, trigger_once, interval).start()


def run_landing_stream(spark: SparkSession, job: str, landing: str, target: str, checkpoint: str,
                       trigger_once: bool = True, runs_table: str | None = None):
    """Run one of the streams over a landing folder of appended Parquet files.

    ``job`` is one of validator-run-counts, order-intake-counts, telco-scores (needs
    ``runs_table``, the landing folder of validator runs) or points-state.  With ``trigger_once``
    the stream processes what has landed and stops; otherwise it runs every minute.
    """
    run = StreamRun(target=target, checkpoint=checkpoint)
    rows = table_stream(spark, landing)
    if job == "validator-run-counts":
        q = start_counts(validator_run_counts(rows), run, trigger_once)
    elif job == "order-intake-counts":
        q = start_counts(order_intake_counts(rows), run, trigger_once)
    elif job == "telco-scores":
        if not runs_table:
            raise ValueError("telco-scores needs the validator runs table")
        q = start_telco_upserts(rows, table_stream(spark, runs_table), run, trigger_once)
    elif job == "points-state":
        q = start_upserts(points_changes_rows(rows), run, ["customer_id"], POINTS_LATEST, POINTS_COLUMNS, trigger_once)
    else:
        raise ValueError(f"unknown stream {job}")
    q.awaitTermination()


def current_table(spark: SparkSession, run: StreamRun, schema_like: DataFrame) -> DataFrame:
    snap = read_snapshot(spark, run.target)
    if snap is None:
        return spark.createDataFrame([], schema_like.schema)
    return snap


# ------------------------------------------------------------------ one-shot runs over a data folder

def _run_counts(spark, d, table, build, job):
    run = new_run(spark, job)
    stream = build(table_stream(spark, d, table))
    start_counts(stream, run).awaitTermination()
    return current_table(spark, run, build(spark.read.parquet(f"{d}/{table}.parquet")).limit(0))


def validator_run_stream_counts_from(spark: SparkSession, d: str) -> DataFrame:
    return _run_counts(spark, d, "validator_runs", validator_run_counts, "validator_run_counts")


def order_intake_stream_from(spark: SparkSession, d: str) -> DataFrame:
    return _run_counts(spark, d, "eshop_orders", order_intake_counts, "order_intake_counts")


def start_telco_upserts(results: DataFrame, runs: DataFrame, run: StreamRun, trigger_once: bool = True, interval: str = "1 minute"):
    """Start the phone-score upserts over a stream of validator results and one of runs."""
    w = telco_pieces(runs, results).writeStream.outputMode("append").foreachBatch(TelcoUpsert(run.target)).option("checkpointLocation", run.checkpoint)
    return _trigger(w, trigger_once, interval).start()


def telco_score_upsert_stream_from(spark: SparkSession, d: str) -> DataFrame:
    run = new_run(spark, "telco_score_upserts")
    start_telco_upserts(table_stream(spark, d, "validator_results"), table_stream(spark, d, "validator_runs"), run).awaitTermination()
    pieces = telco_pieces(spark.read.parquet(f"{d}/validator_runs.parquet"), spark.read.parquet(f"{d}/validator_results.parquet"))
    return current_table(spark, run, telco_candidates(pieces).limit(0)).select(*TELCO_COLUMNS)


def points_state_upsert_stream_from(spark: SparkSession, d: str) -> DataFrame:
    run = new_run(spark, "points_state_upserts")
    stream = points_changes_rows(table_stream(spark, d, "points_changes"))
    start_upserts(stream, run, ["customer_id"], POINTS_LATEST, POINTS_COLUMNS).awaitTermination()
    empty = points_changes_rows(spark.read.parquet(f"{d}/points_changes.parquet")).limit(0)
    return current_table(spark, run, empty).select(*POINTS_COLUMNS)
