"""Continuous versions of the enrollment, registration, login and monthly jobs.

Sources are request logs (or the enrollments table) arriving as Parquet files
in a folder.  Every stream

* drops replayed copies with a stateful ``dropDuplicates("seq")``, so a copy
  arriving in a later micro-batch is still one request;
* keeps its progress and state in its checkpoint folder, so a restarted query
  resumes after the last committed micro-batch;
* writes each micro-batch's output under ``batch=<id>`` (see ``sinks``), so a
  re-run micro-batch neither loses nor repeats rows.

Enrollments and registrations are decided per micro-batch against the base
snapshot plus everything accepted with a smaller seq, with new ids continuing
after the largest id so far.  A request that arrives after others with a larger
seq reopens those: they are decided again, and their new outcomes and ids
replace the old ones.  So the result always equals the batch job over all
requests that have arrived, whatever their order and the micro-batch
boundaries, and a log in seq order never decides a request twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matricula import schemas
from matricula.functions.credentials import DEFAULT_METHOD
from matricula.functions.text import month_key, utc_day
from matricula.operators import changes as chg
from matricula.operators.admission import assign_ids, max_id
from matricula.operators.credentials import classify_attempts
from matricula.plans.lineage import reliable_checkpoint
from matricula.streaming.sinks import batch_path, done_before, read_batches, read_latest, write_batch

ENROLL_OUTCOME = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("enrollment_id", T.LongType()), T.StructField("enrolled_on", T.DateType()),
    T.StructField("errors", T.ArrayType(T.StringType())),
])
REGISTER_OUTCOME = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("participant_id", T.LongType()), T.StructField("errors", T.ArrayType(T.StringType())),
])
#: What the request streams keep: the outcome and, of accepted requests, the new table row.
ENROLL_DECISION = T.StructType([*ENROLL_OUTCOME.fields, *(
    f for f in schemas.ENROLLMENTS.fields if f.name not in ENROLL_OUTCOME.names)])
REGISTER_DECISION = T.StructType([*REGISTER_OUTCOME.fields, *(
    f for f in schemas.PARTICIPANTS.fields if f.name not in REGISTER_OUTCOME.names)])
LOGIN_OUTCOME = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("participant_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
])
MONTHLY = T.StructType([T.StructField("month", T.StringType()), T.StructField("enrollments", T.LongType())])


def _source(spark: SparkSession, folder: str, name: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query_writer, available_now: bool):
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _reopened(spark: SparkSession, batch: DataFrame, sink_dir: str, batch_id: int) -> tuple[DataFrame, int | None]:
    """Store a micro-batch of requests; return all stored ones from its smallest seq on, and that seq."""
    folder = f"{sink_dir}/requests"
    write_batch(batch, folder, batch_id)
    stored = read_batches(spark, folder, batch.schema, before=batch_id + 1)
    first = spark.read.parquet(batch_path(folder, batch_id)).agg(F.min("seq")).first()[0]
    return stored.where(F.col("seq") >= F.lit(first)), first


def _accepted(decisions: DataFrame, schema: T.StructType) -> DataFrame:
    return decisions.where(F.col("status") == chg.ACCEPTED).select(*schema.names)


def _numbered(decided: DataFrame, earlier: DataFrame, last_id: int, id_col: str) -> DataFrame:
    """Add ``_new_id`` to accepted requests, going on after the earlier accepted ones."""
    accepted = decided.where(F.col("status") == chg.ACCEPTED).select("seq")
    return decided.join(assign_ids(accepted, max(last_id, max_id(earlier, id_col)), "_new_id"), "seq", "left")


def stream_enrollment_requests(
    spark: SparkSession, source_dir: str, enrollments: DataFrame, participants: DataFrame,
    courses: DataFrame, sink_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Decide enroll requests as they arrive; accepted rows are dated by arrival (UTC)."""
    base = enrollments.select(*schemas.ENROLLMENTS.names)
    last_id = max_id(base, "enrollment_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        decisions = f"{sink_dir}/decisions"
        if done_before(spark, batch, decisions, batch_id):
            return
        requests, first = _reopened(spark, batch, sink_dir, batch_id)
        if first is None:
            return
        before = read_latest(spark, decisions, ENROLL_DECISION, before=batch_id).where(F.col("seq") < first)
        earlier = _accepted(before, schemas.ENROLLMENTS)
        decided = reliable_checkpoint(
            chg.decide_enrollments(requests, base.unionByName(earlier), participants, courses))
        decided = _numbered(decided, earlier, last_id, "enrollment_id").withColumnRenamed("_new_id", "enrollment_id")
        enrolled_on = F.when(F.col("enrollment_id").isNotNull(), utc_day("received_at"))
        write_batch(decided.withColumn("enrolled_on", enrolled_on).select(*ENROLL_DECISION.names), decisions, batch_id)

    requests = _source(spark, source_dir, "enrollment_requests", files_per_batch).where(
        F.col("kind") == "enroll").dropDuplicates(["seq"])
    return _run(requests.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir),
                available_now)


def stream_participant_registrations(
    spark: SparkSession, source_dir: str, participants: DataFrame, sink_dir: str, checkpoint_dir: str,
    method: str = DEFAULT_METHOD, files_per_batch: int | None = None, available_now: bool = True,
):
    """Register participants as requests arrive, with salted hashes and new ids.

    A password is hashed when its request arrives; only the hash is stored.
    """
    base = participants.select(*schemas.PARTICIPANTS.names)
    last_id = max_id(base, "participant_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        decisions = f"{sink_dir}/decisions"
        if done_before(spark, batch, decisions, batch_id):
            return
        requests, first = _reopened(spark, chg.hashed_passwords(batch, method), sink_dir, batch_id)
        if first is None:
            return
        before = read_latest(spark, decisions, REGISTER_DECISION, before=batch_id).where(F.col("seq") < first)
        earlier = _accepted(before, schemas.PARTICIPANTS)
        decided = reliable_checkpoint(chg.decide_registrations(
            requests.withColumn("password", F.lit(None).cast("string")), base.unionByName(earlier)).drop("password"))
        decided = _numbered(decided, earlier, last_id, "participant_id")
        decided = decided.join(requests.select("seq", "password_hash"), "seq")
        rows = chg.participant_rows(decided, utc_day("received_at")).drop("participant_id")
        outcomes = decided.select("seq", "status", F.col("_new_id").alias("participant_id"), "errors")
        write_batch(outcomes.join(rows, "seq", "left").select(*REGISTER_DECISION.names), decisions, batch_id)

    requests = _source(spark, source_dir, "participant_requests", files_per_batch).where(
        F.col("kind") == "register").dropDuplicates(["seq"])
    return _run(requests.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir),
                available_now)


def stream_login_outcomes(
    spark: SparkSession, source_dir: str, participants: DataFrame, sink_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, available_now: bool = True,
):
    """Classify login attempts as they arrive; passwords are never written."""
    outcome_dir = f"{sink_dir}/outcomes"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if done_before(spark, batch, outcome_dir, batch_id):
            return
        out = classify_attempts(batch.select("seq", "username", "password"), participants)
        write_batch(out.select("seq", "outcome", "participant_id", "name",
                               F.col("matched_username").alias("username")), outcome_dir, batch_id)

    attempts = _source(spark, source_dir, "login_attempts", files_per_batch).dropDuplicates(["seq"])
    return _run(attempts.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir),
                available_now)


def stream_monthly_enrollments(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, available_now: bool = True,
):
    """Running monthly counts; every micro-batch writes the full current counts.

    The counts live in the query's state store (one row per month), so a
    restart resumes from the checkpoint without counting a row twice.
    """
    counts_dir = f"{sink_dir}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("month", F.col("enrollments").cast("long")), counts_dir, batch_id)

    rows = _source(spark, source_dir, "enrollments", files_per_batch)
    counts = rows.groupBy(month_key("enrolled_on").alias("month")).agg(F.count(F.lit(1)).alias("enrollments"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def latest_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The counts written by the most recent micro-batch."""
    all_batches = spark.read.schema(T.StructType(MONTHLY.fields + [T.StructField("batch", T.IntegerType())])
                                    ).parquet(f"{sink_dir}/counts")
    last = all_batches.agg(F.max("batch")).first()[0]
    return all_batches.where(F.col("batch") == last).select(*MONTHLY.names)


def stream_outcomes(spark: SparkSession, sink_dir: str, schema: T.StructType) -> DataFrame:
    return read_batches(spark, f"{sink_dir}/outcomes", schema)


def decided_requests(spark: SparkSession, sink_dir: str, schema: T.StructType) -> DataFrame:
    """One row per request of an enrollment or registration stream, as decided last."""
    return read_latest(spark, f"{sink_dir}/decisions", schema)


def added_rows(spark: SparkSession, sink_dir: str, decision: T.StructType, table: T.StructType) -> DataFrame:
    """The table rows of the requests that such a stream accepted."""
    return _accepted(read_latest(spark, f"{sink_dir}/decisions", decision), table)
