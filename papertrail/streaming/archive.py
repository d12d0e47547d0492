"""Structured Streaming jobs over the event archive as it lands, shard by shard.

The archive source is a folder of daily shard folders (``event_date=YYYY-MM-DD``) of
Parquet files; new files are picked up oldest first, so shards arrive in order.
Every job keeps its progress in a checkpoint folder and writes through a sink that
makes a replayed micro-batch harmless, so a stopped job restarted from the same
checkpoint ends with the same result as one uninterrupted run. None uses a
watermark: late rows, however late, are counted where they belong.

- :func:`start_push_activity` appends matched pushes through the file sink, whose
  commit log records each batch's files once.
- :func:`start_repo_actions` keeps the monthly counts in the state store and writes
  the totals that each batch changed.
- :func:`start_dedup_events` keeps one state row per event id and writes only ids
  seen for the first time; :func:`start_daily_pushes` recomputes the days a batch
  touched. Both write through ``foreachBatch`` keyed by the batch id, so a replayed
  batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from papertrail import schemas
from papertrail.functions import month_of_timestamp, utc_date
from papertrail.operators import links as L
from papertrail.operators.skew import hot_values, salted_join


def archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The archive folder as a stream, with the declared schema (no inference)."""
    reader = spark.readStream.schema(schemas.GH_ARCHIVE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _writer(df: DataFrame, checkpoint: str, available_now: bool, query_name: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    return w.trigger(availableNow=True) if available_now else w


def hot_repositories(history: DataFrame) -> list:
    """Repositories holding a large share of the pushes already landed (bounded list).

    Streams cannot be counted ahead of time, so hot keys for salting the stream-static
    join are taken from the archive history; busy repositories stay busy.
    """
    return hot_values(history.where(F.col("type") == "PushEvent").select(F.col("repo.name").alias("name")), "name")


def matched_push_stream(
    events: DataFrame, paper: DataFrame, links: DataFrame, hot: list | None = None
) -> DataFrame:
    """Pushes of the stream to repositories of recent pairs, once per pair.

    A stream-static join against one row per repository key with its pair count; the
    fan-out to one row per pair happens after the join. Rows of ``hot`` repositories
    are salted over many tasks.
    """
    counts = L.pairs_per_key(L.recent_pairs(paper, links)).withColumnRenamed("repo_key", "name")
    pushes = events.where(F.col("type") == "PushEvent").select(
        F.col("repo.name").alias("name"), "created_at", "event_date"
    )
    joined = salted_join(pushes, counts, "name", hot=hot or [])
    return joined.select(
        "name",
        "created_at",
        "event_date",
        F.explode(F.array_repeat(F.lit(0), F.col("pairs").cast("int"))).alias("_copy"),
    ).drop("_copy")


def start_push_activity(
    events: DataFrame,
    paper: DataFrame,
    links: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
    hot: list | None = None,
    files_per_shard: int = 2,
) -> StreamingQuery:
    """Appends pushes to repositories of recent papers to a Parquet table as they arrive.

    Rows are clustered by shard and a hash bucket before the file sink, so each batch
    writes at most ``files_per_shard`` files per shard and a busy shard is still
    written by several tasks (adaptive rebalancing does not apply to streams).
    """
    matched = matched_push_stream(events, paper, links, hot)
    bucket = F.pmod(F.xxhash64("name", "created_at"), F.lit(files_per_shard))
    matched = matched.repartition(F.col("event_date"), bucket)
    return (
        _writer(matched, checkpoint, available_now, query_name)
        .format("parquet")
        .outputMode("append")
        .partitionBy("event_date")
        .start(sink)
    )


ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("push_month", T.TimestampType()),
        T.StructField("repo", T.StringType()),
        T.StructField("push_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_repo_actions(
    events: DataFrame,
    paper: DataFrame,
    links: DataFrame,
    root: str,
    checkpoint: str,
    table: str = "repo_actions",
    available_now: bool = True,
    query_name: str | None = None,
    hot: list | None = None,
) -> StreamingQuery:
    """Keeps activity counts per UTC month and repository up to date.

    Counts live in the state store. In update mode each batch emits the (month,
    repository) totals it changed, which are written to ``batch_id=n`` of the table;
    the latest batch's total of a key is the valid one. No earlier output is touched, so
    a job may stop at any moment: the replayed batch writes the same totals to the same
    place. Late rows update the month of their event time.
    """
    spark = events.sparkSession
    path = f"{root.rstrip('/')}/{table}"
    matched = matched_push_stream(events, paper, links, hot)
    counts = matched.groupBy(
        month_of_timestamp("created_at").alias("push_month"), F.col("name").alias("repo")
    ).agg(F.count(F.lit(1)).alias("push_count"))
    spark.createDataFrame([], ACTIONS_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(path)

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(path, batch_id))

    return _writer(counts, checkpoint, available_now, query_name).outputMode("update").foreachBatch(write_totals).start()


def read_repo_actions(spark: SparkSession, root: str, table: str = "repo_actions") -> DataFrame:
    """The monthly activity counts kept so far: each key's total from its latest batch."""
    totals = spark.read.schema(ACTIONS_SCHEMA).parquet(f"{root.rstrip('/')}/{table}")
    return totals.groupBy("push_month", "repo").agg(F.max_by("push_count", "batch_id").alias("push_count"))


DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
    ]
)
DEDUP_TABLE_SCHEMA = T.StructType(list(DEDUP_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def start_dedup_events(
    events: DataFrame, table: str, checkpoint: str, available_now: bool = True, query_name: str | None = None
) -> StreamingQuery:
    """Writes each archive id once, keeping the copy from its earliest shard.

    A streaming aggregation per id keeps, in the state store, the least copy (least
    shard date, then time, type and name) and the first and last batch time the id was
    seen; ``current_timestamp()`` is the batch time, and a replayed batch reuses it.
    In update mode each batch emits the ids it touched; an id is new exactly when its
    first and last batch times are equal, and only those rows are written, to
    ``batch_id=n``, so replaying a batch rewrites the same rows. Because shards arrive
    in order, an id's earliest copy is in the first batch that sees it. The state is
    one row per id, looked up by key, so each batch costs what its own rows cost.
    """
    spark = events.sparkSession
    rows = events.select(
        "id",
        F.struct("event_date", "created_at", "type", F.col("repo.name").alias("repo_name")).alias("copy"),
        F.current_timestamp().alias("seen_at"),
    )
    state = rows.groupBy("id").agg(
        F.min("copy").alias("copy"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
    )
    spark.createDataFrame([], DEDUP_TABLE_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("first_seen") == F.col("last_seen")).select(
            "id", "copy.type", "copy.repo_name", "copy.created_at", "copy.event_date"
        )
        fresh.write.mode("overwrite").parquet(_batch_path(table, batch_id))

    return _writer(state, checkpoint, available_now, query_name).outputMode("update").foreachBatch(write_batch).start()


def read_dedup_events(spark: SparkSession, table: str) -> DataFrame:
    """The deduplicated events written so far."""
    return spark.read.schema(DEDUP_TABLE_SCHEMA).parquet(table).drop("batch_id")


PUSH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("push_rows", T.LongType()),
        T.StructField("pushes", T.LongType()),
        T.StructField("repos", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def start_daily_pushes(
    events: DataFrame, root: str, checkpoint: str, available_now: bool = True, query_name: str | None = None
) -> StreamingQuery:
    """Keeps per-day push counts (rows, distinct ids, distinct repositories) up to date.

    Each batch appends its pushes to a log partitioned by UTC day and batch id, then
    recomputes only the days it touched from the log (partition pruning) and
    replaces those days in the result. Replaying a batch rewrites the same log
    partitions and the same days, so counts stay exact across restarts.
    """
    spark = events.sparkSession
    log, result = f"{root.rstrip('/')}/push_log", f"{root.rstrip('/')}/daily_pushes"
    spark.createDataFrame([], PUSH_LOG_SCHEMA).write.mode("append").partitionBy("day", "batch_id").parquet(log)
    spark.createDataFrame([], DAILY_SCHEMA).write.mode("append").partitionBy("day").parquet(result)
    pushes = events.where(F.col("type") == "PushEvent").select(
        "id", F.col("repo.name").alias("name"), utc_date("created_at").alias("day")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "day", "batch_id"
            ).parquet(log)
            # Bounded by the calendar days one batch touches.
            days = [r[0] for r in batch.select("day").distinct().collect()]
        finally:
            batch.unpersist()
        if not days:
            return
        touched = spark.read.schema(PUSH_LOG_SCHEMA).parquet(log).where(F.col("day").isin(days))
        daily = touched.groupBy("day").agg(
            F.count(F.lit(1)).alias("push_rows"),
            F.count_distinct("id").alias("pushes"),
            F.count_distinct("name").alias("repos"),
        )
        daily.select(*DAILY_SCHEMA.names).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("day").parquet(result)

    return _writer(pushes, checkpoint, available_now, query_name).foreachBatch(write_batch).start()


def read_daily_pushes(spark: SparkSession, root: str) -> DataFrame:
    """The per-day push counts maintained so far."""
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{root.rstrip('/')}/daily_pushes").select(
        "day", "push_rows", "pushes", "repos"
    )
