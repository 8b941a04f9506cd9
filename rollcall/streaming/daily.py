"""Per-day check-in counts over the check-in log as a stream.

The log arrives in creation order, and a row's timestamp may lag days behind
rows read before it.  Each micro-batch writes its check-ins counted by day and
student.  Such counts add up, so the figures of every day, the still-open last
ones included, are the sums over all batches: exact distinct students without a
sketch, and no row is left out for being late.  Counts are written under their
batch id, so a restart never counts twice.

With a delay the stream keeps the counts itself, and only of the days that are still
open: a day closes once check-ins later than its end plus the delay have been read,
and rows that are read for it after that are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import new_run_dir
from rollcall.streaming.common import MAX_FILES, read_batches, run_to_end, stream_table, write_batch


def stream_daily_checkins(spark: SparkSession, root: str, out_dir: str, max_files: int = MAX_FILES,
                          delay: str | None = None) -> DataFrame:
    """Runs the stream over everything available and returns the days' figures.

    ``delay`` is how late a check-in may arrive, such as ``2 days``; by default all count.
    """
    logs = stream_table(spark, root, "attendance_logs", max_files).where(F.col("timestamp").isNotNull())
    n = F.count(F.lit(1)).alias("n")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if delay is None:
            batch = batch.groupBy(F.to_date("timestamp").alias("date"), "student_id").agg(n)
        write_batch(batch, out_dir, "day_counts", batch_id)

    if delay is None:
        writer, total = logs.select("timestamp", "student_id").writeStream, F.sum("n")
    else:
        # Each batch brings the new totals of the days and students that it changed.
        days = logs.select(F.col("timestamp").cast("timestamp").alias("at"), "student_id").withWatermark("at", delay).groupBy(
            F.window("at", "1 day").alias("day"), "student_id").agg(n)
        counts = days.select(F.to_date("day.start").alias("date"), "student_id", "n")
        writer, total = counts.writeStream.outputMode("update"), F.max("n")
    run_to_end(writer.foreachBatch(apply), f"{out_dir}/checkpoint")
    counts = read_batches(spark, out_dir, "day_counts")
    if counts is None:
        return spark.createDataFrame([], "date date, unique_students long, total_checkins long")
    return (counts.groupBy("date", "student_id").agg(total.alias("n"))
            .groupBy("date").agg(F.count("student_id").alias("unique_students"),
                                 F.sum("n").alias("total_checkins"))
            .orderBy(F.col("date").desc()))


def stream_daily_checkins_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_daily_checkins(spark, root, new_run_dir(spark, "stream_daily_checkins"))


# The per-day figures of the batch report without its null-date row.
STREAM_DAILY_CHECKINS_SQL = """
SELECT CAST(timestamp AS DATE) AS date, count(DISTINCT student_id)::BIGINT AS unique_students,
       count(*)::BIGINT AS total_checkins
FROM attendance_logs WHERE timestamp IS NOT NULL GROUP BY CAST(timestamp AS DATE)
"""
