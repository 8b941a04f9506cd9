"""Pending profiles for new student accounts as a stream.

Accounts arrive in file order.  Each micro-batch writes the profiles of its own student
accounts under its batch id and reads no earlier batch.  Registration numbers are made
of the batch's number and the account's place in it, and are longer than every stored
number, so they stay unique across batches, restarts and later streams that find these
profiles stored.  A replayed batch gives the same numbers and overwrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.appends import with_defaults
from rollcall.operators.ranking import ordered_index, string_prefix_bucket
from rollcall.session import new_run_dir
from rollcall.sources.tables import Tables
from rollcall.streaming.common import MAX_FILES, read_batches, run_to_end, stream_table, write_batch

#: Digits for a batch's number and, at least, for an account's place in it.
BATCH_DIGITS, PLACE_DIGITS = 8, 10
#: Stored numbers with more digits than this can't meet new ones.
LONGEST_NUMBER = 40

PROFILE_COLUMNS = ["user_id", "student_id", "name", "email", "phone", "college", "department", "year",
                   "registration_number", "status"]


def new_profiles(t: Tables, users: DataFrame, batch_id: int, place_digits: int) -> DataFrame:
    """``students`` rows for the student accounts among ``users`` that have none."""
    missing = users.where("role = 'student'").join(
        t.students.select(F.col("user_id").alias("id")), "id", "left_anti").select("id", "email", "created_at")
    numbered = ordered_index(missing, [F.col("id")], string_prefix_bucket("id"), "place")
    number = F.concat(F.lit(f"1{batch_id:0{BATCH_DIGITS}d}"), F.lpad(F.col("place").cast("string"), place_digits, "0"))
    rows = numbered.select(
        F.col("id").alias("user_id"), F.when(F.col("email") == "", "New Student").otherwise(F.col("email")).alias("name"),
        "email", F.lit("").alias("phone"), F.lit("Default College").alias("college"),
        F.lit("Not Specified").alias("department"), F.lit("1st").alias("year"),
        number.alias("registration_number"), F.col("created_at").alias("ts"))
    return with_defaults(rows, "students", "user_id")


def stream_new_profiles(t: Tables, root: str, out_dir: str, max_files: int = MAX_FILES) -> DataFrame:
    """Runs the stream over everything available and returns all profiles it made.
    Their ``students`` rows are stored under ``out_dir``/students."""
    digits = F.when(F.col("registration_number").rlike(rf"^[0-9]{{1,{LONGEST_NUMBER}}}$"), F.length("registration_number"))
    longest = t.students.agg(F.max(digits)).first()[0] or 0
    place_digits = max(PLACE_DIGITS, longest - BATCH_DIGITS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_profiles(t, batch, batch_id, place_digits), out_dir, "students", batch_id)

    users = stream_table(t.spark, root, "users", max_files)
    run_to_end(users.writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")
    made = read_batches(t.spark, out_dir, "students")
    if made is None:
        made = t.students.limit(0)
    return made.withColumnRenamed("id", "student_id").select(*PROFILE_COLUMNS)


def stream_new_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_new_profiles(Tables.from_path(spark, root), root, new_run_dir(spark, "stream_new_profiles"))
