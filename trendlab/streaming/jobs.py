"""The trend and ingest jobs on Structured Streaming.

The streaming trend job is the batch plan with three changes:

* a watermark on broker time (default 60 s) lets the window aggregation
  emit each window once, when it is closed, and bounds all state;
* replayed copies are dropped by a stateful de-duplication keyed by record
  and broker time, whose state the watermark expires;
* velocity and momentum come from per-key state (``VelocityProcessor``)
  instead of ``lag``.

Each micro-batch is written by ``foreachBatch`` so that a batch replayed after
a failure replaces its own output (trend rows in the results table that batch
runs share, other streams in ``batch_id=<n>`` folders): the sink is idempotent
and the checkpoint makes the whole query exactly once. Every ``(spark, tables_dir)`` function here runs its stream to the
end of the available input (``availableNow``) and returns the written
output as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab import schema
from trendlab.functions import scoring as S
from trendlab.functions import text as T
from trendlab.operators import ingest as I
from trendlab.operators import messages as M
from trendlab.operators import observations as O
from trendlab.operators import trends as TR
from trendlab.operators import windows as W
from trendlab.operators.sentiment import Lexicon
from trendlab.operators.serve import show_top_trends
from trendlab.plans import results as R
from trendlab.plans.trend_job import trend_momentum
from trendlab.plans.workspace import new_run_dir
from trendlab.schema import CELL_KEY, RECORD_KEY
from trendlab.sources.tables import Tables
from trendlab.streaming import sources as SRC
from trendlab.streaming.state import CELL_WITH_METRICS, KEY_BUCKETS, ROCKSDB_PROVIDER, ROCKSDB_ROW_COUNT, VelocityProcessor

WATERMARK = "60 seconds"
TRIGGER_SECONDS = 15


# ---- plans ------------------------------------------------------------------------


def stream_records(raw: DataFrame, topics=None, watermark: str = WATERMARK) -> DataFrame:
    """Decoded records of a raw topic stream with a watermark on broker time."""
    return M.decode_records(M.select_topics(raw, topics)).withWatermark("ts", watermark)


def _dedup_by_record_and_time(df: DataFrame) -> DataFrame:
    # Copies share key and broker time; the watermark on ts expires the state.
    return df.dropDuplicates(RECORD_KEY + ["ts"])


def stream_cells(
    raw: DataFrame,
    lexicon: Lexicon,
    topics=None,
    watermark: str = WATERMARK,
    window_seconds: int = W.WINDOW_SECONDS,
    slide_seconds: int = W.SLIDE_SECONDS,
    tags: M.TagRules = M.TagRules(),
) -> DataFrame:
    """Sliding-window cells of a raw topic stream, each emitted once when closed.

    A micro-batch may come in a single file or topic partition. Its records are
    dealt out before their texts are scored, in the way that removing copies
    needs anyway, so all cores score and nothing is shuffled twice.
    """
    records = stream_records(raw, topics, watermark).repartition(*RECORD_KEY, "ts")
    facts = O.distinct_message_facts(records, lexicon, _dedup_by_record_and_time, tags)
    return W.sliding_cells(O.explode_observations(facts), window_seconds, slide_seconds)


def with_stream_velocity(cells: DataFrame, ttl_ms: int | None = None) -> DataFrame:
    """Cells with velocity and momentum from per-key state (append mode)."""
    bucket = F.pmod(F.xxhash64("hashtag", "country"), F.lit(KEY_BUCKETS))
    return cells.withColumn("bucket", bucket).groupBy("bucket").transformWithStateInPandas(
        statefulProcessor=VelocityProcessor(ttl_ms),
        outputStructType=CELL_WITH_METRICS,
        outputMode="Append",
        timeMode="ProcessingTime" if ttl_ms else "None",
    )


def stream_trend_rows(
    raw: DataFrame,
    lexicon: Lexicon,
    topics=None,
    watermark: str = WATERMARK,
    clamp_frequency: bool = False,
    ttl_ms: int | None = None,
    tags: M.TagRules = M.TagRules(),
) -> DataFrame:
    """Trend rows (fixed schema) of a raw topic stream, one per closed window cell."""
    vm = with_stream_velocity(stream_cells(raw, lexicon, topics, watermark, tags=tags), ttl_ms)
    return TR.to_result_schema(
        vm.withColumn("sentiment_type", S.sentiment_label("sentiment_score")).withColumn(
            "trend_score",
            S.trend_score("frequency", "sentiment_score", "trend_momentum", clamp_frequency),
        )
    )


def stream_message_counts_plan(raw: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Distinct records per 15-second interval of broker time, emitted when closed."""
    records = M.decode_records(raw).select(*RECORD_KEY, "ts").withWatermark("ts", watermark)
    return W.interval_counts(_dedup_by_record_and_time(records))


def dedup_trend_stream(rows: DataFrame, event_time: str = "event_time", delay: str = WATERMARK) -> DataFrame:
    """Trend rows of a stream, each (timestamp, hashtag, country) once.

    A replay arriving within ``delay`` of its first copy is never emitted
    again; state for a cell is dropped once the watermark passes it.
    """
    return rows.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(CELL_KEY)


# ---- running ----------------------------------------------------------------------


BatchWriter = Callable[[DataFrame, int], None]


def idempotent_parquet_writer(path: str) -> BatchWriter:
    """A ``foreachBatch`` function writing batch n to ``path/batch_id=n`` (overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def results_writer(path: str, show_top: bool = False) -> BatchWriter:
    """A ``foreachBatch`` function appending trend rows to the results table at ``path``.

    Each micro-batch is a run of its own, named by the query's lasting id and
    the batch, so a replay after a restart replaces its own rows. ``show_top``
    prints the batch's ten best trend rows above 0.5, untruncated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        rows, run = batch.dropDuplicates(CELL_KEY), f"{query}-{batch_id}"
        if not show_top:
            R.write_results(rows, path, run=run)
            return
        rows.persist()
        try:
            R.write_results(rows, path, run=run)
            show_top_trends(rows)
        finally:
            rows.unpersist()

    return write


def run_stream(
    df: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    trigger_seconds: int = TRIGGER_SECONDS,
    output_mode: str = "append",
    writer: BatchWriter | None = None,
    state_partitions: int | None = None,
):
    """Start ``df`` with an idempotent parquet sink; wait when it is a catch-up run.

    ``available_now`` processes what is there and stops (for catch-up runs
    and tests); otherwise the query triggers every ``trigger_seconds`` and
    the running query is returned. ``state_partitions`` (default: the
    cluster's cores) sets the number of state partitions on a query's first
    start; a restarted query keeps the number in its checkpoint.
    """
    w = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(writer or idempotent_parquet_writer(output_path))
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    spark = df.sparkSession
    # Counting the rows of a RocksDB state looks every key up before it is written or removed.
    settings = {"spark.sql.shuffle.partitions": str(state_partitions or _cores(spark)), ROCKSDB_ROW_COUNT: "false"}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        q = w.start()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if available_now:
        q.awaitTermination()
    return q


def _cores(spark: SparkSession) -> int:
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_stream_output(spark: SparkSession, output_path: str, struct, may_be_missing: bool = False) -> DataFrame:
    """All batches written by an idempotent sink, as one DataFrame.

    A stream without any input writes no batch and so no files;
    ``may_be_missing`` reads that as an empty table instead of an error.
    """
    try:
        df = spark.read.parquet(output_path)
    except AnalysisException as error:
        if may_be_missing and error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], struct)
        raise
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def published_in(spark: SparkSession, path: str, hours: Iterable[int]) -> DataFrame:
    """What was published for posts that arrived in these hours; folders of other hours are not even listed."""
    folders = []
    for folder in (f"{path}/hour={hour}" for hour in hours):
        try:
            spark.read.schema(_PUBLISHED).parquet(folder)
            folders.append(folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    if not folders:
        return spark.createDataFrame([], _PUBLISHED_BY_HOUR)
    return spark.read.schema(_PUBLISHED_BY_HOUR).option("basePath", path).parquet(*folders)


def publish_writer(path: str, keywords: DataFrame | str, lang: str = "en", send: Callable[[DataFrame], None] | None = None) -> BatchWriter:
    """A ``foreachBatch`` function that publishes the qualifying posts of a feed, each once.

    Copies of a post carry its arrival time. So each micro-batch is compared
    with what others published for the same arrival hours, whatever the order
    in which posts come: no first delivery is ever too late, no state has to be
    kept, and the work does not grow with the number of earlier batches.
    Messages lie in ``hour=<arrival>/batch=<name>`` folders. ``send`` passes
    them on as well, for example to a topic; a batch that is replayed after a
    failure may be sent twice. Keyword lists of any size work, as each
    micro-batch is an ordinary table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        posts = I.qualifying_posts(batch, keywords, lang).select("post_id", "key", "value", "created_at", "received_at")
        posts = posts.withColumn("hour", T.hour_start("received_at")).persist()
        try:
            hours = [r["hour"] for r in posts.select("hour").distinct().collect()]
            known = published_in(spark, path, hours).where(F.col("batch") != own).select("hour", "post_id", "received_at")
            new = posts.join(known, ["hour", "post_id", "received_at"], "left_anti").withColumn("batch", F.lit(own))
            writer = new.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("hour", "batch").parquet(path)
            if send:
                send(published_in(spark, path, hours).where(F.col("batch") == own))
        finally:
            posts.unpersist()

    return write


def run_ingest_stream(
    posts: DataFrame,
    keywords: DataFrame | str,
    output_path: str,
    checkpoint_path: str,
    lang: str = "en",
    available_now: bool = False,
    send: Callable[[DataFrame], None] | None = None,
):
    """Publish the qualifying posts of a feed stream to ``output_path``, until stopped.

    Started again with the same checkpoint, the job goes on where it stopped.
    """
    return run_stream(posts, output_path, checkpoint_path, available_now, writer=publish_writer(output_path, keywords, lang, send))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Per-key state of the trend stream needs the RocksDB state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


# ---- jobs over a folder of tables ---------------------------------------------------


def _run_to_end(
    spark: SparkSession, name: str, df: DataFrame, struct, run_dir: str | None = None, writer: Callable[[str], BatchWriter] = idempotent_parquet_writer
) -> DataFrame:
    """Process what input there is; a second run with the same ``run_dir`` goes on where the first one stopped."""
    run = run_dir or new_run_dir(spark, name)
    run_stream(df, f"{run}/output", f"{run}/checkpoint", writer=writer(f"{run}/output"))
    return read_stream_output(spark, f"{run}/output", struct, may_be_missing=True)


_CELLS = schema.StructType(
    [f for f in CELL_WITH_METRICS.fields if f.name not in ("trend_velocity", "trend_momentum")]
)
_COUNTS = schema.StructType(
    [schema.StructField("window_end", schema.LongType()), schema.StructField("messages", schema.LongType())]
)
_VM = schema.StructType(
    [f for f in CELL_WITH_METRICS.fields if f.name not in ("sum_sentiment", "sentiment_score")]
)
_PUBLISHED = schema.StructType(
    [
        schema.StructField("post_id", schema.LongType()),
        schema.StructField("key", schema.StringType()),
        schema.StructField("value", schema.StringType()),
        schema.StructField("created_at", schema.TimestampType()),
        schema.StructField("received_at", schema.TimestampType()),
    ]
)
_PUBLISHED_BY_HOUR = schema.StructType(
    [*_PUBLISHED.fields, schema.StructField("hour", schema.LongType()), schema.StructField("batch", schema.StringType())]
)


def stream_message_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Records per closed 15-second interval, counted on the topic table read as a stream."""
    raw = SRC.topic_file_stream(spark, Tables(spark, tables_dir).path("topic_messages"))
    return _run_to_end(spark, "message-counts", stream_message_counts_plan(raw), _COUNTS, run_dir)


def stream_sliding_cells(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Sliding-window cells of the topic table read as a stream, one per closed window."""
    t = Tables(spark, tables_dir)
    raw = SRC.topic_file_stream(spark, t.path("topic_messages"))
    cells = stream_cells(raw, Lexicon(t.sentiment_lexicon()))
    return _run_to_end(spark, "sliding-cells", cells, _CELLS, run_dir)


def stream_velocity_state(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Velocity and momentum of the emitted cells, kept as per-key state."""
    use_rocksdb_state(spark)
    t = Tables(spark, tables_dir)
    raw = SRC.topic_file_stream(spark, t.path("topic_messages"))
    vm = with_stream_velocity(stream_cells(raw, Lexicon(t.sentiment_lexicon())))
    return _run_to_end(spark, "velocity-state", vm.select(*[f.name for f in _VM.fields]), _VM, run_dir)


def trend_momentum_stream(spark: SparkSession, tables_dir: str, topics=None, max_files_per_trigger=None, run_dir: str | None = None) -> DataFrame:
    """The trend job on the topic table read as a stream."""
    use_rocksdb_state(spark)
    t = Tables(spark, tables_dir)
    raw = SRC.topic_file_stream(spark, t.path("topic_messages"), max_files_per_trigger)
    run = run_dir or new_run_dir(spark, "trend-stream")
    run_trend_stream(
        spark, raw, Lexicon(t.sentiment_lexicon()), f"{run}/results", f"{run}/checkpoint", topics, available_now=True, show_top=False
    )
    return R.read_results(spark, f"{run}/results")


def run_trend_stream(
    spark: SparkSession,
    raw: DataFrame,
    lexicon: Lexicon,
    output_path: str,
    checkpoint_path: str,
    topics=None,
    watermark: str = WATERMARK,
    available_now: bool = False,
    ttl_ms: int | None = None,
    trigger_seconds: int = TRIGGER_SECONDS,
    show_top: bool = True,
    reset_output: bool = False,
    tags: M.TagRules = M.TagRules(),
):
    """Start the streaming trend job on ``raw`` (e.g. ``topic_stream``), writing trend rows.

    ``lexicon`` may also be a scorer from ``sentiment.model_scorer``.
    ``reset_output`` empties the results table first.

    Every ``trigger_seconds`` the closed windows are scored and appended to
    the results table at ``output_path``, which batch runs may share, and the
    batch's best rows are printed.
    """
    use_rocksdb_state(spark)
    if reset_output:
        R.reset_results(spark, output_path)
    rows = stream_trend_rows(raw, lexicon, topics, watermark, ttl_ms=ttl_ms, tags=tags)
    writer = results_writer(output_path, show_top)
    return run_stream(rows, output_path, checkpoint_path, available_now, trigger_seconds, writer=writer)


def publish_posts_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The ingest job on the feed table read as a stream; each qualifying post once."""
    t = Tables(spark, tables_dir)
    posts = SRC.feed_file_stream(spark, t.path("feed_posts"))
    out = _run_to_end(spark, "publish-stream", posts, _PUBLISHED, run_dir, lambda path: publish_writer(path, t.track_keywords()))
    return out.select("post_id", "key", "value", "created_at")


def feed_to_trends(spark: SparkSession, tables_dir: str, keywords: DataFrame | str | None = None, run_dir: str | None = None) -> DataFrame:
    """The whole system on the post feed: the ingest job publishes messages, the trend job reads them and stores its rows.

    ``keywords`` defaults to the table of tracked keywords. A second run with
    the same ``run_dir`` resumes the ingest job and replaces the trend rows.
    """
    t = Tables(spark, tables_dir)
    run = run_dir or new_run_dir(spark, "feed-to-trends")
    feed = SRC.feed_file_stream(spark, t.path("feed_posts"))
    run_ingest_stream(feed, t.track_keywords() if keywords is None else keywords, f"{run}/messages", f"{run}/checkpoint", available_now=True)
    messages = read_stream_output(spark, f"{run}/messages", _PUBLISHED, may_be_missing=True)
    rows = trend_momentum(I.published_records(messages), Lexicon(t.sentiment_lexicon()))
    R.write_results(rows, f"{run}/results", run="feed")
    return R.read_results(spark, f"{run}/results")
