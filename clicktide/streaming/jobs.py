"""The streaming jobs: hot items, hot pages with late data, hourly traffic, changelogs.

Every job takes a streaming DataFrame and a :class:`Locations` (where its
tables and checkpoints live, both on shared storage) and returns a
:class:`Job`. Bounded runs use ``trigger(availableNow=True)``; ``finish()``
waits for the input to drain and then closes every window still open. Live
deployments pass ``processing_time`` instead.

The per-folder jobs process each micro-batch with ``foreachBatch`` (see
:mod:`clicktide.streaming.incremental`): they parse and quarantine lines,
derive every folder's watermark from the data, add the batch's counted rows
to the open windows' counts, emit the windows that became final and store
the still-open counts as the next state snapshot. Every table is written
under ``batch_id=N`` with overwrite, so a batch replayed after a failure
rewrites the same rows and the checkpoint makes the job exactly-once.

Lateness rules (``M`` = newest event second of folders with a smaller name):

* hot items, page views, unique visitors: a row counts in window ``e`` only
  if ``e > M``; windows with ``e <= M`` are final.
* hot pages: a GET counts unless ``M - 1 >= e + 60`` (1 s disorder, 60 s
  lateness); a GET whose every window is past that is routed to ``late``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.time import HOUR
from clicktide.operators.changelog import table_diff
from clicktide.operators.reports import leaderboards
from clicktide.operators.windows import ranked_windows, run_segments
from clicktide.sources.lines import (
    MOST_SECONDS,
    PARSED,
    hour_folder,
    parse_access_lines,
    parse_behavior_lines,
    rejected_lines,
)
from clicktide.streaming.incremental import (
    FOLDER_MARK,
    Marks,
    advance_marks,
    marks_schema,
    merge_counts,
    merge_runs,
    newest_event,
    split_closed,
    split_runs,
    window_runs,
    with_folder_marks,
)
from clicktide.streaming.ranking import changes, ranking_schema, revise
from clicktide.streaming.sinks import (
    BATCH,
    batch_ids,
    batch_path,
    latest,
    latest_before,
    read_table,
    write_batch,
    write_snapshot,
)

TOP_N = 5
# Hot items: 1 h windows sliding 5 min. Hot pages: 10 min windows sliding 5 s,
# 1 s disorder and 60 s allowed lateness.
ITEM_WINDOW_S, ITEM_SLIDE_S = 3600, 300
PAGE_WINDOW_S, PAGE_SLIDE_S = 600, 5
PAGE_DISORDER_S, PAGE_LATENESS_S = 1, 60
PAGE_CUTOFF_S = PAGE_DISORDER_S + PAGE_LATENESS_S
FOLDER = "_folder"

ITEM_RANKING = ranking_schema("item_id", T.LongType())
URL_RANKING = ranking_schema("url", T.StringType())
ITEM_COUNTS = T.StructType(
    [T.StructField("window_end", T.LongType()), T.StructField("item_id", T.LongType()), T.StructField("cnt", T.LongType())]
)
ITEM_RUNS = T.StructType([T.StructField("item_id", T.LongType()), *[T.StructField(c, T.LongType()) for c in ("lo", "hi", "cnt")]])
URL_RUNS = T.StructType([T.StructField("url", T.StringType()), *[T.StructField(c, T.LongType()) for c in ("lo", "hi", "cnt")]])
VISITS = T.StructType(
    [T.StructField("window_end", T.LongType()), T.StructField("user_id", T.LongType()), T.StructField("views", T.LongType())]
)
TRAFFIC_SCHEMA = T.StructType(
    [T.StructField("window_end", T.LongType()), T.StructField("pv", T.LongType()), T.StructField("uv", T.LongType())]
)
REPORT_SCHEMA = T.StructType([T.StructField("window_end", T.LongType()), T.StructField("report", T.StringType())])
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("is_add", T.BooleanType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("rk", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("cnt", T.LongType()),
    ]
)
LATE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)
REVISION_SCHEMA = T.StructType(
    [
        T.StructField("window_end", T.LongType()),
        T.StructField("revision", T.LongType()),
        T.StructField("rk", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Locations:
    """Where a job keeps its output tables and its checkpoints."""

    output: str
    checkpoint: str

    def table(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"

    def check(self, name: str) -> str:
        return f"{self.checkpoint.rstrip('/')}/{name}"


@dataclass
class Job:
    """Started streaming queries plus the step that closes open windows at the end of a bounded run."""

    queries: list[StreamingQuery]
    close: Callable[[], None] | None = None

    def finish(self) -> None:
        """Wait for a bounded (available-now) run to drain its input, then close what is still open."""
        for q in self.queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError(f"streaming query failed: {q.exception()}")
        if self.close is not None:
            self.close()


def _start(writer, name: str, loc: Locations, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", loc.check(name))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def each_batch(
    df: DataFrame, fn: Callable[[DataFrame, int], None], name: str, loc: Locations,
    processing_time: str | None,
) -> StreamingQuery:
    """Run ``fn`` on every micro-batch. Its rows are kept while it runs, so what ``df`` computes is computed once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return _start(df.writeStream.foreachBatch(run), name, loc, processing_time)


def _is_view() -> Column:
    return F.col("behavior") == F.lit("pv")


def is_get() -> Column:
    return F.col("method") == F.lit("GET")


def _closing(close: Callable[[], None], close_at_end: bool, processing_time: str | None):
    return close if close_at_end and not processing_time else None


def _rank(runs: DataFrame, key: str, n: int, size: int, slide: int) -> DataFrame:
    segments = run_segments(runs, [key], ["cnt"], size // slide, combine=False)
    return ranked_windows(segments, [key], ["cnt"], ["cnt"], n, slide).select("window_end", "rk", key, "cnt")


def _rank_items(runs: DataFrame, n: int) -> DataFrame:
    return _rank(runs, "item_id", n, ITEM_WINDOW_S, ITEM_SLIDE_S)


def _rank_urls(runs: DataFrame, n: int) -> DataFrame:
    return _rank(runs, "url", n, PAGE_WINDOW_S, PAGE_SLIDE_S)


def _last_window(mark: int | None, behind: int, slide: int) -> int | None:
    """Index of the last window that ends ``behind`` seconds before a watermark or earlier."""
    return None if mark is None else (mark - behind) // slide


def _publish_ranking(ranked: DataFrame, loc: Locations, key: str, label: str, batch_id: int | None) -> None:
    """Write a ranking and its reports for a batch, or for the windows still open when ``batch_id`` is None."""
    ranked = ranked.persist()
    reports = leaderboards(ranked, key, label)
    if batch_id is None:
        _write_open(ranked, loc, "ranking")
        _write_open(reports, loc, "reports")
    else:
        write_batch(ranked, loc.table("ranking"), batch_id)
        write_batch(reports, loc.table("reports"), batch_id)
    ranked.unpersist()


def _write_open(rows: DataFrame, loc: Locations, name: str) -> None:
    """Store the rows of windows still open after the newest batch of a table."""
    write_batch(rows, loc.table(f"{name}_open"), max(batch_ids(rows.sparkSession, loc.table(name)), default=-1))


def _closed_and_open(spark: SparkSession, loc: Locations, name: str, schema: T.StructType) -> DataFrame:
    """Final rows, and those of open windows unless a newer batch has gone beyond them."""
    closed = read_table(spark, loc.table(name), schema).drop(BATCH)
    newest = max(batch_ids(spark, loc.table(name)), default=-1)
    if newest not in batch_ids(spark, loc.table(f"{name}_open")):
        return closed
    return closed.unionByName(spark.read.schema(schema).parquet(batch_path(loc.table(f"{name}_open"), newest)))


def _accepted_behavior_rows(parsed: DataFrame) -> DataFrame:
    """Typed events. A time beyond the range of timestamps lies in no window and moves no watermark."""
    p = F.col(PARSED)
    return parsed.where(p["reason"].isNull() & p["ts"].between(-MOST_SECONDS, MOST_SECONDS)).select(
        hour_folder(F.col("file_name")).alias(FOLDER),
        p["user_id"].alias("user_id"),
        p["item_id"].alias("item_id"),
        p["behavior"].alias("behavior"),
        p["ts"].alias("ts"),
    )


def accepted_access_rows(parsed: DataFrame) -> DataFrame:
    p = F.col(PARSED)
    return parsed.where(p["reason"].isNull()).select(
        hour_folder(F.col("file_name")).alias(FOLDER),
        "line_id",
        *[p[c].alias(c) for c in ("ip", "user_id", "event_time", "method", "url")],
        F.unix_seconds(p["event_time"]).alias("t"),
    )


def arrival_hour_folder(arrival: str = "arrival_time") -> Column:
    """Arrival hour of a typed event, as an orderable folder key (hours since the epoch)."""
    return F.floor(F.unix_micros(F.col(arrival)) / F.lit(3_600_000_000)).cast("bigint")


# --------------------------------------------------------------------------- hot items

def hot_items_job(
    lines: DataFrame, loc: Locations, n: int = TOP_N, processing_time: str | None = None,
    close_at_end: bool = True,
) -> Job:
    """Behaviour CSV lines -> quarantine, top-``n`` items per final window, one report per window.

    Tables: ``quarantine``, ``ranking`` and ``reports`` per batch; ``state`` holds
    the open windows' counts; a bounded run ends with ``ranking_open`` /
    ``reports_open`` for the windows still open when input stopped.
    """

    def step(parsed: DataFrame, batch_id: int) -> None:
        spark = parsed.sparkSession
        write_batch(rejected_lines(parsed), loc.table("quarantine"), batch_id)
        events = _accepted_behavior_rows(parsed).persist()
        marks = advance_marks(events, loc.table("marks"), FOLDER, F.col("ts"), batch_id)
        views = with_folder_marks(events, FOLDER, marks).where(_is_view())
        delta = window_runs(views, F.col("ts"), F.col(FOLDER_MARK), ["item_id"], ITEM_WINDOW_S, ITEM_SLIDE_S)
        counts = merge_runs(latest_before(spark, loc.table("state"), batch_id, ITEM_RUNS), delta, ["item_id"])
        counts = counts.persist()
        final, still_open = split_runs(counts, _last_window(marks.after, 0, ITEM_SLIDE_S))
        _publish_ranking(_rank_items(final, n), loc, "item_id", "itemId", batch_id)
        write_snapshot(still_open, loc.table("state"), batch_id)
        counts.unpersist()
        events.unpersist()

    def close() -> None:
        spark = lines.sparkSession
        _publish_ranking(_rank_items(latest(spark, loc.table("state"), ITEM_RUNS), n), loc, "item_id", "itemId", None)

    query = each_batch(parse_behavior_lines(lines), step, "lines", loc, processing_time)
    return Job([query], _closing(close, close_at_end, processing_time))


def hot_items_job_ranking(spark: SparkSession, loc: Locations) -> DataFrame:
    """The ranking table of :func:`hot_items_job`: ``window_end, rk, item_id, cnt``."""
    return _closed_and_open(spark, loc, "ranking", ITEM_RANKING)


def job_reports(spark: SparkSession, loc: Locations) -> DataFrame:
    """The report table of a ranking job: ``window_end, report``."""
    return _closed_and_open(spark, loc, "reports", REPORT_SCHEMA)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def quarantine_table(spark: SparkSession, loc: Locations) -> DataFrame:
    """Rejected lines with their reason."""
    return read_table(spark, loc.table("quarantine"), QUARANTINE_SCHEMA).drop(BATCH)


# --------------------------------------------------------------------------- hot items in SQL

# This batch's counted views per window and item, stated in SQL over the view
# ``behavior_events`` (the batch's accepted events with their folder watermark).
HOT_ITEMS_COUNT_SQL = """
WITH runs AS (
  SELECT item_id,
         greatest(floor(ts / 300) + 1, floor(_folder_mark / 300) + 1) AS lo,
         floor(ts / 300) + 12 AS hi,
         count(*) AS n
  FROM behavior_events
  WHERE behavior = 'pv'
  GROUP BY 1, 2, 3)
SELECT idx * 300000 AS window_end, item_id, CAST(sum(n) AS BIGINT) AS cnt
FROM (SELECT item_id, n, explode(sequence(lo, hi)) AS idx FROM runs WHERE lo <= hi)
GROUP BY 1, 2
"""

# Open windows' counts after the batch, and the top 5 of the windows it touched.
HOT_ITEMS_MERGE_SQL = """
SELECT window_end, item_id, CAST(sum(cnt) AS BIGINT) AS cnt
FROM (SELECT window_end, item_id, cnt FROM open_counts UNION ALL SELECT window_end, item_id, cnt FROM batch_counts)
GROUP BY window_end, item_id
"""

HOT_ITEMS_RANK_SQL = """
SELECT window_end, CAST(rk AS BIGINT) AS rk, item_id, cnt FROM (
  SELECT window_end, item_id, cnt,
         row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rk
  FROM {counts}
  WHERE window_end IN (SELECT window_end FROM batch_counts))
WHERE rk <= 5
"""


def hot_items_sql_job(
    lines: DataFrame, loc: Locations, processing_time: str | None = None,
) -> Job:
    """Hot items stated in SQL over named views, published as a changelog of ranking rows.

    Each micro-batch registers its events as ``behavior_events``, counts them
    in SQL, merges the counts into the open windows (``open_counts``), re-ranks
    the windows it touched and emits retractions of their old rows and
    additions of their new ones. Windows the watermark has made final leave
    the state.
    """

    def step(parsed: DataFrame, batch_id: int) -> None:
        spark = parsed.sparkSession
        write_batch(rejected_lines(parsed), loc.table("quarantine"), batch_id)
        events = _accepted_behavior_rows(parsed).persist()
        marks = advance_marks(events, loc.table("marks"), FOLDER, F.col("ts"), batch_id)
        with_folder_marks(events, FOLDER, marks).createOrReplaceTempView("behavior_events")
        batch_counts = spark.sql(HOT_ITEMS_COUNT_SQL).persist()
        batch_counts.createOrReplaceTempView("batch_counts")
        latest_before(spark, loc.table("state"), batch_id, ITEM_COUNTS).createOrReplaceTempView("open_counts")
        merged = spark.sql(HOT_ITEMS_MERGE_SQL).persist()
        merged.createOrReplaceTempView("merged_counts")
        old_top = spark.sql(HOT_ITEMS_RANK_SQL.format(counts="open_counts"))
        new_top = spark.sql(HOT_ITEMS_RANK_SQL.format(counts="merged_counts"))
        write_batch(changes(old_top, new_top, "item_id", batch_id), loc.table("changelog"), batch_id)
        _, still_open = split_closed(merged, None if marks.after is None else marks.after * 1000)
        write_snapshot(still_open, loc.table("state"), batch_id)
        merged.unpersist()
        batch_counts.unpersist()
        events.unpersist()

    return Job([each_batch(parse_behavior_lines(lines), step, "lines", loc, processing_time)])


def changelog_table(spark: SparkSession, loc: Locations) -> DataFrame:
    """The changelog of :func:`hot_items_sql_job` or :func:`hot_items_changelog_job`."""
    return read_table(spark, loc.table("changelog"), CHANGE_SCHEMA).drop(BATCH)


def hot_items_changelog_job(events: DataFrame, loc: Locations, processing_time: str | None = None) -> Job:
    """Typed behaviour stream -> changelog of the hot items ranking; every view counts, however late.

    With no lateness bound no window ever becomes final, so all counts are kept:
    each batch adds its own as runs of windows to ``counts`` and rewrites none
    of the earlier ones. It then ranks the windows from its oldest to its
    newest view anew and publishes what changes (see
    :mod:`clicktide.streaming.ranking`).
    """
    views = events.where(_is_view()).select("item_id", "ts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = window_runs(batch, F.col("ts"), F.lit(None).cast("long"), ["item_id"], ITEM_WINDOW_S, ITEM_SLIDE_S)
        write_batch(delta, loc.table("counts"), batch_id)
        counts = read_table(spark, loc.table("counts"), ITEM_RUNS).where(F.col(BATCH) <= batch_id)
        first, last = counts.where(F.col(BATCH) == batch_id).agg(F.min("lo"), F.max("hi")).first()
        if first is None:
            first, last = 0, -1
        touched = split_runs(split_runs(counts.drop(BATCH), last)[0], first - 1)[1]
        top = _rank_items(touched, TOP_N).persist()
        live = latest_before(spark, loc.table("live"), batch_id, ITEM_RANKING)
        new_live, old = revise(live, top, first * ITEM_SLIDE_S * 1000, last * ITEM_SLIDE_S * 1000)
        write_batch(changes(old, top, "item_id", batch_id), loc.table("changelog"), batch_id)
        write_snapshot(new_live, loc.table("live"), batch_id)
        top.unpersist()

    return Job([each_batch(views, publish, "counts", loc, processing_time)])


# --------------------------------------------------------------------------- hourly traffic

def _hourly_step(events: DataFrame, loc: Locations, batch_id: int, spark: SparkSession) -> None:
    marks = advance_marks(events, loc.table("marks"), FOLDER, F.col("ts"), batch_id)
    views = with_folder_marks(events, FOLDER, marks).where(_is_view())
    end = (F.floor(F.col("ts") / F.lit(HOUR)).cast("bigint") + 1) * F.lit(HOUR)
    counted = views.where(F.col(FOLDER_MARK).isNull() | (end > F.col(FOLDER_MARK)))
    delta = counted.groupBy((end * 1000).cast("bigint").alias("window_end"), "user_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    visits = merge_counts(latest_before(spark, loc.table("state"), batch_id, VISITS), delta, ["user_id"], "views")
    visits = visits.persist()
    final, still_open = split_closed(visits, None if marks.after is None else marks.after * 1000)
    write_batch(_hourly_totals(final), loc.table("hourly"), batch_id)
    write_snapshot(still_open, loc.table("state"), batch_id)
    visits.unpersist()


def _hourly_totals(visits: DataFrame) -> DataFrame:
    """``window_end, pv, uv`` from per-(hour, viewer) view counts."""
    return visits.groupBy("window_end").agg(
        F.sum("views").cast("bigint").alias("pv"), F.count(F.lit(1)).cast("bigint").alias("uv")
    )


def hourly_visitors_job(
    events: DataFrame, loc: Locations, processing_time: str | None = None, close_at_end: bool = True,
    folder: Column | None = None,
) -> Job:
    """Typed events -> ``hourly`` table of final hours (``window_end, pv, uv``), each hour once.

    Exact distinct viewers: the state holds one row per open hour and viewer
    (with its views), merged by a shuffle on (hour, viewer); no task ever holds
    an hour's whole visitor set. ``folder`` is the arrival unit (default: the
    arrival hour).
    """
    unit = arrival_hour_folder() if folder is None else folder
    typed = events.select(unit.alias(FOLDER), "user_id", "behavior", "ts")

    def step(batch: DataFrame, batch_id: int) -> None:
        _hourly_step(batch, loc, batch_id, batch.sparkSession)

    def close() -> None:
        spark = events.sparkSession
        _write_open(_hourly_totals(latest(spark, loc.table("state"), VISITS)), loc, "hourly")

    return Job([each_batch(typed, step, "events", loc, processing_time)], _closing(close, close_at_end, processing_time))


def behavior_lines_hourly_job(
    lines: DataFrame, loc: Locations, processing_time: str | None = None, close_at_end: bool = True,
) -> Job:
    """Behaviour CSV lines -> quarantine and the hourly page-view / unique-visitor table."""

    def step(parsed: DataFrame, batch_id: int) -> None:
        spark = parsed.sparkSession
        write_batch(rejected_lines(parsed), loc.table("quarantine"), batch_id)
        events = _accepted_behavior_rows(parsed).persist()
        _hourly_step(events, loc, batch_id, spark)
        events.unpersist()

    def close() -> None:
        spark = lines.sparkSession
        _write_open(_hourly_totals(latest(spark, loc.table("state"), VISITS)), loc, "hourly")

    return Job([each_batch(parse_behavior_lines(lines), step, "lines", loc, processing_time)], _closing(close, close_at_end, processing_time))


def hourly_table(spark: SparkSession, loc: Locations) -> DataFrame:
    """The hourly table: ``window_end, pv, uv``."""
    return _closed_and_open(spark, loc, "hourly", TRAFFIC_SCHEMA)


PAIR_SCHEMA = T.StructType([T.StructField("window_end", T.LongType()), T.StructField("user_id", T.LongType())])


def hourly_traffic_upsert_job(
    events: DataFrame, loc: Locations, processing_time: str | None = None,
    disorder_s: int = 1, lateness_s: int = 60, folder: Column | None = None,
) -> Job:
    """Keep a keyed hourly ``window_end, pv, uv`` table current, revising hours with late views.

    A view counts unless its folder's watermark (newest earlier event minus
    ``disorder_s``) is ``lateness_s`` past its hour's end. Each batch merges
    its views into the table: new (hour, viewer) pairs are found by an
    anti-join against the pairs kept for hours that can still change, and the
    touched hours' rows are replaced in a new snapshot keyed by ``window_end``.
    A replayed batch rewrites the same snapshot.
    """
    unit = arrival_hour_folder() if folder is None else folder
    typed = events.select(unit.alias(FOLDER), "user_id", "behavior", "ts")
    cutoff_s = disorder_s + lateness_s

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = advance_marks(batch, loc.table("marks"), FOLDER, F.col("ts"), batch_id)
        views = with_folder_marks(batch, FOLDER, marks).where(_is_view())
        end = (F.floor(F.col("ts") / F.lit(HOUR)).cast("bigint") + 1) * F.lit(HOUR)
        counted = views.where(F.col(FOLDER_MARK).isNull() | (end > F.col(FOLDER_MARK) - F.lit(cutoff_s)))
        counted = counted.select((end * 1000).cast("bigint").alias("window_end"), "user_id").persist()
        kept = latest_before(spark, loc.table("pairs"), batch_id, PAIR_SCHEMA)
        new_pairs = counted.distinct().join(kept, ["window_end", "user_id"], "left_anti")
        delta = counted.groupBy("window_end").agg(F.count(F.lit(1)).alias("d_pv")).join(
            new_pairs.groupBy("window_end").agg(F.count(F.lit(1)).alias("d_uv")), "window_end", "full_outer"
        )
        table = latest_before(spark, loc.table("traffic"), batch_id, TRAFFIC_SCHEMA)
        merged = table.join(delta, "window_end", "full_outer").select(
            "window_end",
            (F.coalesce("pv", F.lit(0)) + F.coalesce("d_pv", F.lit(0))).cast("bigint").alias("pv"),
            (F.coalesce("uv", F.lit(0)) + F.coalesce("d_uv", F.lit(0))).cast("bigint").alias("uv"),
        )
        write_snapshot(merged, loc.table("traffic"), batch_id)
        pairs = kept.unionByName(new_pairs)
        if marks.after is not None:
            # Hours no later view can reach are final; their pairs are no longer needed.
            pairs = pairs.where(F.col("window_end") > F.lit((marks.after - cutoff_s) * 1000))
        write_snapshot(pairs, loc.table("pairs"), batch_id)
        counted.unpersist()

    return Job([each_batch(typed, step, "events", loc, processing_time)])


def traffic_table(spark: SparkSession, loc: Locations) -> DataFrame:
    """The keyed table of :func:`hourly_traffic_upsert_job` as it stands now."""
    return latest(spark, loc.table("traffic"), TRAFFIC_SCHEMA)


# --------------------------------------------------------------------------- hot pages

def _page_counts(parsed: DataFrame, loc: Locations, batch_id: int) -> tuple[DataFrame, DataFrame, Marks]:
    """Quarantine rejected lines, route late GETs; return (requests with marks, merged runs of windows, the marks)."""
    spark = parsed.sparkSession
    write_batch(rejected_lines(parsed), loc.table("quarantine"), batch_id)
    rows = accepted_access_rows(parsed).persist()
    marks = advance_marks(rows, loc.table("marks"), FOLDER, F.col("t"), batch_id)
    marked = with_folder_marks(rows, FOLDER, marks).persist()
    last_end = (F.floor(F.col("t") / F.lit(PAGE_SLIDE_S)) + F.lit(PAGE_WINDOW_S // PAGE_SLIDE_S)) * F.lit(PAGE_SLIDE_S)
    late = marked.where(is_get() & (F.col(FOLDER_MARK) - F.lit(PAGE_DISORDER_S) >= last_end + F.lit(PAGE_LATENESS_S)))
    write_batch(late.select(*LATE_SCHEMA.fieldNames()), loc.table("late"), batch_id)
    gets = marked.where(is_get())
    delta = window_runs(
        gets, F.col("t"), F.col(FOLDER_MARK) - F.lit(PAGE_CUTOFF_S), ["url"], PAGE_WINDOW_S, PAGE_SLIDE_S
    )
    counts = merge_runs(latest_before(spark, loc.table("state"), batch_id, URL_RUNS), delta, ["url"]).persist()
    # The parsed rows are needed only until the marked rows and counts are cached.
    marked.count()
    counts.count()
    rows.unpersist()
    return marked, counts, marks


def hot_pages_job(
    lines: DataFrame, loc: Locations, n: int = TOP_N, processing_time: str | None = None,
    close_at_end: bool = True,
) -> Job:
    """Access-log lines -> quarantine, late GET lines, final top-``n`` URLs per window, reports.

    A window is final once no later GET can count in it (``e <= M - 61``); its
    ranking is published then, and the still-open windows' counts are kept.
    """

    def step(parsed: DataFrame, batch_id: int) -> None:
        marked, counts, marks = _page_counts(parsed, loc, batch_id)
        final, still_open = split_runs(counts, _last_window(marks.after, PAGE_CUTOFF_S, PAGE_SLIDE_S))
        _publish_ranking(_rank_urls(final, n), loc, "url", "page", batch_id)
        write_snapshot(still_open, loc.table("state"), batch_id)
        counts.unpersist()
        marked.unpersist()

    def close() -> None:
        spark = lines.sparkSession
        _publish_ranking(_rank_urls(latest(spark, loc.table("state"), URL_RUNS), n), loc, "url", "page", None)

    return Job([each_batch(parse_access_lines(lines), step, "lines", loc, processing_time)], _closing(close, close_at_end, processing_time))


def hot_pages_job_ranking(spark: SparkSession, loc: Locations) -> DataFrame:
    """The final ranking table of :func:`hot_pages_job`: ``window_end, rk, url, cnt``."""
    return _closed_and_open(spark, loc, "ranking", URL_RANKING)


def late_lines_table(spark: SparkSession, loc: Locations) -> DataFrame:
    """The late GET lines routed by :func:`hot_pages_job`."""
    return read_table(spark, loc.table("late"), LATE_SCHEMA).drop(BATCH)


def hot_pages_revisions_job(
    lines: DataFrame, loc: Locations, n: int = TOP_N, processing_time: str | None = None,
    close_at_end: bool = True,
) -> Job:
    """Every published URL ranking: the first top ``n`` when a window fires, then each revision.

    A window fires once the watermark (newest event minus 1 s) reaches its
    end; its top ``n`` is then published with ``revision`` = batch id. Later
    batches whose late GETs change that top ``n`` publish it again, until the
    60 s allowance has passed and the window is final. At the end of a bounded
    run, windows that never fired are published once.
    """

    def step(parsed: DataFrame, batch_id: int) -> None:
        spark = parsed.sparkSession
        marked, counts, marks = _page_counts(parsed, loc, batch_id)
        previous = latest_before(spark, loc.table("state"), batch_id, URL_RUNS)
        fired_before = _last_window(marks.newest_before, PAGE_DISORDER_S, PAGE_SLIDE_S)
        fired_after = _last_window(marks.newest_after, PAGE_DISORDER_S, PAGE_SLIDE_S)
        old_top = _rank_urls(split_runs(previous, fired_before)[0], n)
        new_top = _rank_urls(split_runs(counts, fired_after)[0], n).persist()
        was_fired = F.lit(False) if fired_before is None else F.col("window_end") <= F.lit(fired_before * PAGE_SLIDE_S * 1000)
        changed = table_diff(old_top, new_top.where(was_fired), ["window_end", "rk"], ["url", "cnt"])
        first = new_top.where(~was_fired)
        revised = new_top.where(was_fired).join(changed.select("window_end").distinct(), "window_end", "left_semi")
        published = first.unionByName(revised).withColumn("revision", F.lit(batch_id).cast("bigint"))
        write_batch(published.select(*REVISION_SCHEMA.fieldNames()), loc.table("revisions"), batch_id)
        _, still_open = split_runs(counts, _last_window(marks.after, PAGE_CUTOFF_S, PAGE_SLIDE_S))
        write_snapshot(still_open, loc.table("state"), batch_id)
        new_top.unpersist()
        counts.unpersist()
        marked.unpersist()

    def close() -> None:
        spark = lines.sparkSession
        newest = newest_event(latest(spark, loc.table("marks"), marks_schema(FOLDER, T.StringType())))
        state = latest(spark, loc.table("state"), URL_RUNS)
        _, unfired = split_runs(state, _last_window(newest, PAGE_DISORDER_S, PAGE_SLIDE_S))
        final_id = max(batch_ids(spark, loc.table("revisions")) or [-1]) + 1
        last = _rank_urls(unfired, n).withColumn("revision", F.lit(final_id).cast("bigint"))
        _write_open(last.select(*REVISION_SCHEMA.fieldNames()), loc, "revisions")

    return Job([each_batch(parse_access_lines(lines), step, "lines", loc, processing_time)], _closing(close, close_at_end, processing_time))


def revisions_table(spark: SparkSession, loc: Locations) -> DataFrame:
    """Every ranking published by :func:`hot_pages_revisions_job`."""
    return _closed_and_open(spark, loc, "revisions", REVISION_SCHEMA)
