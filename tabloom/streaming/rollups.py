"""Roll-ups kept current while child rows arrive as a stream of files.

Both jobs are Structured Streaming aggregations keyed by the parent id. The
running sums and counts live in the state store of the checkpoint, so a
stop and restart resumes from the last committed micro-batch: every file is
read once and every row counted once, whatever the arrival order and batch
sizes. No watermark is set, because a late row (an old month arriving last)
must still count; the state therefore holds one entry per parent id, which
is the size of the result itself and is spread over the shuffle partitions.

Each micro-batch emits the rows of the parents it changed (update mode) and
upserts them into a stored table under the batch id. A batch replayed after
a failure finds its version committed and writes nothing, so the stored
table never counts a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.plans.churn import PRICE_COLUMNS
from tabloom.plans.common import Job
from tabloom.plans.credit import CREDIT_INSTALLMENTS_ROLLUP_SQL, KEY, installment_measures
from tabloom.sources.stores import Stage, is_directory, upsert
from tabloom.sources.tables import declared_schema, table_path


def _batch_version(batch_id: int) -> str:
    return f"batch-{batch_id:015d}"


def run_upserting_stream(aggregated: DataFrame, stage: Stage, keys: list[str], checkpoint: str,
                         max_files: int | None = None, available_now: bool = True) -> None:
    """Runs the keyed streaming aggregation until the available input is consumed."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(stage, batch, keys, version=_batch_version(batch_id))

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    query.awaitTermination()


def _source(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    """A file stream over a folder of Parquet files; a single-file table is watched in its folder by name."""
    reader = spark.readStream.schema(declared_schema(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = path.rstrip("/")
    if not is_directory(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def installments_stream_aggregate(stream: DataFrame) -> DataFrame:
    m = installment_measures(stream)
    return m.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("instal_count"), F.coalesce(F.sum("dpd"), F.lit(0.0)).alias("instal_dpd_sum"),
        F.coalesce(F.sum("amt_payment"), F.lit(0.0)).alias("instal_amt_payment_sum"), F.max("amt_payment").alias("instal_amt_payment_max"),
        F.avg("perc").alias("instal_perc_mean"))


def price_stream_aggregate(stream: DataFrame) -> DataFrame:
    return stream.groupBy("id").agg(F.count(F.lit(1)).alias("rows"),
                                    *[F.avg(c).alias(f"mean_{c}") for c in PRICE_COLUMNS])


def stream_installments_rollup(job: Job, source: str, max_files: int | None = None) -> DataFrame:
    """Consumes the installment files at ``source`` and returns the stored per-applicant roll-up."""
    stage = job.stage("installments_stream_rollup")
    agg = installments_stream_aggregate(_source(job.spark, source, "installments", max_files))
    run_upserting_stream(agg, stage, [KEY], f"{job.folder}/checkpoints/installments_stream_rollup", max_files)
    return stage.read()


def stream_price_means(job: Job, source: str, max_files: int | None = None) -> DataFrame:
    stage = job.stage("price_history_stream_means")
    agg = price_stream_aggregate(_source(job.spark, source, "price_history", max_files))
    run_upserting_stream(agg, stage, ["id"], f"{job.folder}/checkpoints/price_history_stream_means", max_files)
    return stage.read()


def installments_stream_rollup(spark: SparkSession, base: str) -> DataFrame:
    job = Job(spark, base, "streams")
    out = stream_installments_rollup(job, table_path(base, "installments"))
    return out.select(KEY, "instal_count", "instal_dpd_sum", "instal_amt_payment_sum", "instal_amt_payment_max",
                      "instal_perc_mean")


def price_history_stream_means(spark: SparkSession, base: str) -> DataFrame:
    job = Job(spark, base, "streams")
    out = stream_price_means(job, table_path(base, "price_history"))
    return out.select("id", "rows", "mean_price_p1_var", "mean_price_p1_fix")


# ---------------------------------------------------------------- SQL statement of each query (DuckDB), for tests

INSTALLMENTS_STREAM_ROLLUP_SQL = ("SELECT sk_id_curr, instal_count, instal_dpd_sum, instal_amt_payment_sum, "
                                  "instal_amt_payment_max, instal_perc_mean FROM (" + CREDIT_INSTALLMENTS_ROLLUP_SQL + ")")

PRICE_HISTORY_STREAM_MEANS_SQL = """
SELECT id, count(*) AS rows, avg(price_p1_var) AS mean_price_p1_var, avg(price_p1_fix) AS mean_price_p1_fix
FROM price_history GROUP BY id
"""
