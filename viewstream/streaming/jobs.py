"""Continuous forms of the jobs, on Structured Streaming.

Every job reads a landing folder that receives files of one log, keeps its
progress in a checkpoint, and writes to a sink that a restarted or replayed
micro-batch cannot double count:

- every job remembers which offsets of each log partition it has handled, as ranges
  (``streaming/seen.py``), so a record counts once however often, late or out of
  order it is delivered, and the state does not grow with the records;
- counts add each batch's new records to a bucketed, versioned index, which ignores
  a batch id that it already holds; current tables (catalog, profiles) keep one
  stateful row for each key;
- the best-window and session jobs apply the per-record lateness rule (a
  record is judged against the greatest event time that arrived before it),
  which a per-batch watermark cannot express, so they keep their clock and
  open windows or sessions in versioned state tables inside ``foreachBatch``.

Jobs run with ``availableNow`` by default, which processes
what has landed and stops; pass a processing-time trigger to run forever (the
job then returns at once and its query is in ``spark.streams.active``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstream import schemas
from viewstream.functions.columns import doc_id, event_time, micros, words
from viewstream.operators.catalog import listed_products
from viewstream.operators.joins import asof_join, version_timeline
from viewstream.operators.ranking import nest_top_products, top_n_per_group
from viewstream.operators.sessions import SUMMARY, bucket_summaries, chain
from viewstream.operators.windows import GRACE_US, WINDOW_US, arrived_before, tumbling_counts
from viewstream.plans import raw as raw_plans
from viewstream.plans.inputs import category_catalog, not_null
from viewstream.plans.leaderboards import BOARD_SIZE, rank_products
from viewstream.plans.sessions import PAIR, SESSION_GAP_US, SESSION_LATENESS_US
from viewstream.sinks.versioned import BatchFolders, UpsertIndex, VersionedTable
from viewstream.streaming.batches import consume, log_stream, merged_logs, records_of, with_added, with_newest
from viewstream.streaming.seen import SeenRecords

WORD_COUNT = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
STAGED_WORD = T.StructType([T.StructField("word", T.StringType()), T.StructField("title", T.StringType())])
CATEGORY_COUNT = T.StructType([T.StructField("category", T.StringType()),
                               T.StructField("count", T.LongType())])
PRODUCT_COUNT = T.StructType([T.StructField("product", T.StringType()),
                              T.StructField("views", T.LongType())])
BOARD = T.StructType([T.StructField("category", T.StringType()),
                      T.StructField("top_products", T.ArrayType(schemas.TOP_PRODUCT))])
BEST_WINDOW = T.StructType([T.StructField("product", T.StringType()),
                            T.StructField("window_start", T.TimestampType()),
                            T.StructField("window_end", T.TimestampType()),
                            T.StructField("count", T.LongType())])
OPEN_WINDOW = T.StructType([T.StructField("product", T.StringType()),
                            T.StructField("window_start", T.TimestampType()),
                            T.StructField("count", T.LongType())])
CLOCK = T.StructType([T.StructField("clock_us", T.LongType())])
SESSIONS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("product", T.StringType()),
                         T.StructField("_start", T.LongType()), T.StructField("_end", T.LongType()),
                         T.StructField("_last_offset", T.LongType()),
                         T.StructField("_last_viewed_at", T.TimestampType()),
                         T.StructField("_views", T.LongType())])
UNIQUE_VIEW = T.StructType([T.StructField("product", T.StringType()), T.StructField("user_id", T.StringType()),
                            T.StructField("viewed_at", T.TimestampType())])
SESSION_CHANGE = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("op", T.StringType()),
                               T.StructField("user_id", T.StringType()), T.StructField("product", T.StringType()),
                               T.StructField("session_start", T.TimestampType()),
                               T.StructField("session_end", T.TimestampType()),
                               T.StructField("viewed_at", T.TimestampType()),
                               T.StructField("views", T.LongType())])
LISTED_PRODUCT = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("name", T.StringType()),
                               T.StructField("category", T.StringType()), T.StructField("log_offset", T.LongType())])
TIMED_VIEW = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("product", T.StringType()),
                           T.StructField("event_time", T.TimestampType())])
CATALOG = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("name", T.StringType()),
                        T.StructField("category", T.StringType()), T.StructField("changed_at", T.TimestampType())])
SHOPPER = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("name", T.StringType()),
                        T.StructField("country", T.StringType()), T.StructField("city", T.StringType()),
                        T.StructField("age", T.IntegerType())])
ARCHIVE = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("partition_no", T.IntegerType()),
                        T.StructField("log_offset", T.LongType()), T.StructField("product", T.StringType()),
                        T.StructField("user_id", T.StringType()), T.StructField("viewed_at", T.TimestampType())])
VIEW_RECORD = T.StructType([T.StructField("partition_no", T.IntegerType()),
                            T.StructField("log_offset", T.LongType()),
                            T.StructField("record_key", T.StringType()), T.StructField("product", T.StringType()),
                            T.StructField("user_id", T.StringType()), T.StructField("viewed_at", T.TimestampType())])


def unpublished(batch: int) -> None:
    """The default of ``publish``, which jobs call once the result of a batch is written; a repeated batch may call it again."""


def settled(batch_df: DataFrame, batch: int, root: str) -> DataFrame:
    """Write a micro-batch's rows once and read them back.

    The rows of a stateful stream (de-duplication, aggregation) must be
    computed exactly once per batch: a merge that used them twice in one job
    would run the stateful operator twice over the same state. The per-batch
    folder is overwritten when a batch is replayed.
    """
    path = f"{root}/_batches/b={batch}"
    batch_df.write.mode("overwrite").parquet(path)
    return batch_df.sparkSession.read.schema(batch_df.schema).parquet(path)


def _upsert_settled(index: UpsertIndex, root: str, deleted: str | None = None):
    """Upsert each batch's rows; a replayed batch is still consumed (its state
    stores must commit) but leaves the index as it is."""
    def fold(batch_df: DataFrame, batch: int) -> None:
        index.upsert(batch, settled(batch_df, batch, root), deleted)
    return fold


def is_followed(changes: DataFrame | UpsertIndex | str) -> bool:
    """Whether a changelog is read as a stream: a landing folder or a streaming DataFrame."""
    return isinstance(changes, str) or isinstance(changes, DataFrame) and changes.isStreaming


def _catalog_now(changes: DataFrame | UpsertIndex) -> DataFrame:
    """Current products with a category. The index of ``product_catalog_stream``
    is read anew at each call, so it follows that stream while this one runs."""
    if isinstance(changes, UpsertIndex):
        return listed_products(changes.read()).select("product_id", "name", "category")
    return category_catalog(changes)


# --- word count: books -> staged words -> per-word index -------------------------------

def word_count_stream(spark: SparkSession, landing: str | DataFrame, root: str,
                      trigger: str | None = None, publish: Callable[[int], None] = unpublished) -> UpsertIndex:
    """Count words of the books landing in ``landing`` into ``<root>/index``.

    Each batch of books first becomes word rows in ``<root>/staging``; the
    staged rows are counted and added to the stored words.
    """
    seen = SeenRecords(spark, f"{root}/seen")
    staging = BatchFolders(spark, f"{root}/staging", STAGED_WORD)
    index = UpsertIndex(spark, f"{root}/index", ["word"], WORD_COUNT)

    def fold(batch_df: DataFrame, batch: int) -> None:
        if seen.is_committed(batch):
            return
        books = seen.fresh(batch_df, batch).where("title IS NOT NULL AND contents IS NOT NULL")
        staging.write(batch, books.select(F.explode(words("contents")).alias("word"), "title"))
        counts = staging.read(batch).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        index.upsert(batch, with_added(index, batch, counts, ["count"]))
        publish(batch)
        seen.commit(batch, batch_df)

    consume(log_stream(spark, landing, "book_texts"), fold, f"{root}/checkpoints/counts", trigger)
    return index


# --- category count: view stream joined to the current catalog -----------------------

def count_products(spark: SparkSession, landing: str | DataFrame, changes: DataFrame | UpsertIndex | str, root: str,
                   trigger: str | None, report: Callable[[int, DataFrame], None]) -> None:
    """Keep the views of each product in ``<root>/product_counts`` and call ``report(batch, counts)`` after
    each batch with the views of all listed products: category, id, name and views.

    A changelog that is a landing folder or a stream is read by the same job, and its current products
    are kept in ``<root>/products``: a change takes effect in the batch that brings it, with or without new views.
    """
    seen = SeenRecords(spark, f"{root}/seen")
    totals = UpsertIndex(spark, f"{root}/product_counts", ["product"], PRODUCT_COUNT)
    products = UpsertIndex(spark, f"{root}/products", ["product_id"], LISTED_PRODUCT)
    followed = is_followed(changes)

    def fold(batch_df: DataFrame, batch: int) -> None:
        if seen.is_committed(batch):
            return
        records = records_of(batch_df, "product_views") if followed else batch_df
        if followed:
            latest = (records_of(batch_df, "product_changes").where(F.col("product_id").isNotNull())
                      .select("product_id", "product.name", "product.category", "log_offset"))
            products.upsert(batch, with_newest(products, batch, latest))
            catalog = listed_products(products.read(before=batch + 1))
        else:
            catalog = _catalog_now(changes)
        views = seen.fresh(records.select(*schemas.RECORD_KEY, "product"), batch).where(F.col("product").isNotNull())
        counts = views.groupBy("product").agg(F.count(F.lit(1)).alias("views"))
        totals.upsert(batch, with_added(totals, batch, counts, ["views"]))
        report(batch, totals.read(before=batch + 1).join(catalog, F.col("product") == F.col("product_id"))
               .select("category", F.col("product_id").alias("id"), "name", "views"))
        seen.commit(batch, records)

    stream = (merged_logs(spark, {"product_views": landing, "product_changes": changes}) if followed
              else log_stream(spark, landing))
    consume(stream, fold, f"{root}/checkpoints/counts", trigger)


def counted_categories(counts: DataFrame) -> DataFrame:
    return counts.groupBy("category").agg(F.sum("views").alias("count"))


def category_count_stream(spark: SparkSession, landing: str | DataFrame, changes: DataFrame | UpsertIndex | str, root: str,
                          trigger: str | None = None) -> UpsertIndex:
    """Views per current category into ``<root>/index``.

    ``changes`` is the product changelog: a table, a landing folder or stream that
    this job follows (see ``count_products``), or the index that
    ``product_catalog_stream`` maintains. With the latter two, new, moved and deleted
    products take effect for their earlier views too:
    each batch adds up the stored counts per product, not the views.
    """
    index = UpsertIndex(spark, f"{root}/index", ["category"], CATEGORY_COUNT)

    count_products(spark, landing, changes, root, trigger,
                   lambda batch, counts: index.replace(batch, counted_categories(counts)))
    return index


# --- historical category count: each view takes the version in force when viewed ----

def _counted_asof(views: DataFrame, timeline: DataFrame) -> DataFrame:
    """Views per category under the versions of ``timeline``; views outside of them don't count."""
    first_us = views.select(F.min(micros("event_time"))).scalar()
    last_us = views.select(F.max(micros("event_time"))).scalar()
    return (asof_join(views, timeline, "product", "event_time", first_us, last_us)
            .where(F.col("value").isNotNull() & F.col("value.category").isNotNull())
            .groupBy(F.col("value.category").alias("category")).agg(F.count(F.lit(1)).alias("count")))


def category_count_asof_stream(spark: SparkSession, landing: str | DataFrame, changes: DataFrame | str, root: str,
                               trigger: str | None = None) -> UpsertIndex:
    """Views per category where each view counts under the category its product
    had at the view's event time, into ``<root>/index``.

    ``changes`` is the whole changelog as a table, or a landing folder or stream of it that this
    job follows. A version that arrives late changes in which interval earlier versions of its product
    were in force. Only the views in such intervals are counted again: they are taken from where the vanished
    intervals had them and added where the new ones put them. For this the times of all views are
    kept in ``<root>/views`` and the changelog in ``<root>/changelog``.
    """
    seen = SeenRecords(spark, f"{root}/seen")
    kept = BatchFolders(spark, f"{root}/views", TIMED_VIEW)
    changelog = UpsertIndex(spark, f"{root}/changelog", schemas.RECORD_KEY, schemas.PRODUCT_CHANGES)
    index = UpsertIndex(spark, f"{root}/index", ["category"], CATEGORY_COUNT)
    followed = is_followed(changes)

    def moved(batch: int, records: DataFrame) -> DataFrame:
        """What the new versions in ``records`` add to and take from the counts of earlier views."""
        products = records.select("product_id").distinct()
        before, after = (version_timeline(changelog.read(before=b).join(products, "product_id", "left_semi"))
                         for b in (batch, batch + 1))
        earlier = kept.read().where(F.col("batch_id") < batch).join(
            products.withColumnRenamed("product_id", "product"), "product", "left_semi")
        return _counted_asof(earlier, after.subtract(before)).unionByName(
            _counted_asof(earlier, before.subtract(after)).withColumn("count", -F.col("count")))

    def fold(batch_df: DataFrame, batch: int) -> None:
        if seen.is_committed(batch):
            return
        records = records_of(batch_df, "product_views") if followed else batch_df
        views = (seen.fresh(records, batch).where(F.col("product").isNotNull() & F.col("viewed_at").isNotNull())
                 .select(F.lit(batch).cast("long").alias("batch_id"), "product", event_time("viewed_at").alias("event_time")))
        if followed:
            versions = records_of(batch_df, "product_changes")
            changelog.upsert(batch, versions.dropDuplicates(schemas.RECORD_KEY))
            kept.write(batch, views)
            counts = _counted_asof(kept.read(batch), version_timeline(changelog.read(before=batch + 1))).unionByName(
                moved(batch, versions)).groupBy("category").agg(F.sum("count").alias("count"))
        else:
            counts = _counted_asof(views, version_timeline(changes))
        index.upsert(batch, with_added(index, batch, counts, ["count"]).withColumn("gone", F.col("count") == 0), "gone")
        seen.commit(batch, records)

    stream = (merged_logs(spark, {"product_views": landing, "product_changes": changes}) if followed
              else log_stream(spark, landing))
    consume(stream, fold, f"{root}/checkpoints/views", trigger)
    return index


# --- leaderboard: per-product counts, ranked under the current catalog -----------------

def category_top_products_stream(spark: SparkSession, landing: str | DataFrame, changes: DataFrame | UpsertIndex | str,
                                 root: str, n: int = BOARD_SIZE, trigger: str | None = None) -> UpsertIndex:
    """Top-``n`` board per category into ``<root>/boards``.

    Each batch ranks the stored counts per product under the catalog as it then
    stands (see ``category_count_stream``), so a product that moved category is
    only on its current board.
    """
    boards = UpsertIndex(spark, f"{root}/boards", ["category"], BOARD)

    count_products(spark, landing, changes, root, trigger,
                   lambda batch, counts: boards.replace(batch, nest_top_products(rank_products(counts, n))))
    return boards


# --- shared per-record clock for lateness --------------------------------------------

class StreamProgress:
    """Greatest event time seen and which records were handled, per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.clock = VersionedTable(spark, f"{root}/clock", CLOCK)
        self.seen = SeenRecords(spark, f"{root}/seen")

    def clock_before(self, batch: int) -> int | None:
        rows = self.clock.read(before=batch).collect()
        return rows[0]["clock_us"] if rows else None

    def commit(self, batch: int, clock_us: int | None, records: DataFrame) -> None:
        self.clock.commit(batch, records.sparkSession.createDataFrame([(clock_us,)], CLOCK))
        self.seen.commit(batch, records)


def _timed(records: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of the records that have them all, with the envelope and ``event_time``."""
    return (records.where(not_null(*columns)).select(*schemas.RECORD_KEY, "logged_at", *columns)
            .withColumn("event_time", event_time("viewed_at")))


def _clock_after(timed: DataFrame, clock_before: int | None) -> int | None:
    top = timed.select(F.max(micros("event_time"))).collect()[0][0]
    return max((v for v in (top, clock_before) if v is not None), default=None)


# --- best closed window ---------------------------------------------------------------

def product_best_window_stream(spark: SparkSession, landing: str | DataFrame, root: str,
                               size_us: int = WINDOW_US, grace_us: int = GRACE_US,
                               trigger: str | None = None, publish: Callable[[int], None] = unpublished) -> UpsertIndex:
    """Best closed window per product into ``<root>/best``.

    Late views (their window closed on the clock they arrived at) are
    dropped; open windows are kept until the clock passes their end plus the
    grace period, then each is offered once to its product's best window.
    """
    progress = StreamProgress(spark, root)
    open_windows = VersionedTable(spark, f"{root}/open_windows", OPEN_WINDOW)
    best = UpsertIndex(spark, f"{root}/best", ["product"], BEST_WINDOW)

    def fold(batch_df: DataFrame, batch: int) -> None:
        if progress.seen.is_committed(batch):
            return
        clock_before = progress.clock_before(batch)
        timed = _timed(batch_df, ["product", "viewed_at"])
        end_us = micros("event_time") - F.pmod(micros("event_time"), F.lit(size_us)) + F.lit(size_us)
        ontime = progress.seen.fresh(arrived_before(timed, end_us + F.lit(grace_us), clock_before), batch)
        # Open windows go on with the count that they have.
        counted = (open_windows.read(before=batch).withColumnRenamed("window_start", "event_time")
                   .unionByName(ontime.select("product", "event_time", F.lit(1).cast("long").alias("count"))))
        windows = tumbling_counts(counted, ["product"], size_us, weight="count").select("product", "window_start", "count").persist()
        clock_after = _clock_after(timed, clock_before)
        closes = micros("window_start") + F.lit(size_us + grace_us) <= F.lit(clock_after).cast("long")
        closed = (windows.where(closes)
                  .withColumn("window_end", F.timestamp_micros(micros("window_start") + F.lit(size_us))))
        open_windows.commit(batch, windows.where(~closes))
        candidates = closed.select("product", "window_start", "window_end", "count").unionByName(
            best.read(before=batch).join(closed.select("product").distinct(), "product", "left_semi"))
        winners = top_n_per_group(candidates, ["product"], [F.desc("count"), F.asc("window_start")], 1)
        best.upsert(batch, winners.drop("rank"))
        publish(batch)
        progress.commit(batch, clock_after, batch_df)
        windows.unpersist()

    consume(log_stream(spark, landing), fold, f"{root}/checkpoints/views", trigger)
    return best


# --- sessions -------------------------------------------------------------------------

def _with_sessions(stored: DataFrame, views: DataFrame, gap_us: int) -> DataFrame:
    """Stored open sessions, extended and merged by new ``views``."""
    fresh = bucket_summaries(views, PAIR, gap_us).select(*PAIR, *SUMMARY)
    return chain(stored.select(*PAIR, *SUMMARY).unionByName(fresh), PAIR, gap_us).select(*PAIR, *SUMMARY)


def _is_final(clock_us: int | None, gap_us: int, lateness_us: int) -> Column:
    """Sessions that can no longer grow: a later view is kept only if it is less
    than ``lateness_us`` behind the clock, and these end further back."""
    if clock_us is None:
        return F.lit(False)
    return F.col("_end") + F.lit(gap_us) <= F.lit(clock_us) - F.lit(lateness_us)


def unique_product_views_stream(spark: SparkSession, landing: str | DataFrame, root: str,
                                gap_us: int = SESSION_GAP_US, lateness_us: int = SESSION_LATENESS_US,
                                trigger: str | None = None, publish: Callable[[int], None] = unpublished) -> tuple[BatchFolders, VersionedTable]:
    """Session-deduplicated views: one row per session into ``<root>/unique``,
    appended once the session can no longer grow. Sessions still open stay in
    ``<root>/open_sessions``; the result is the union of both."""
    progress = StreamProgress(spark, root)
    open_sessions = VersionedTable(spark, f"{root}/open_sessions", SESSIONS)
    unique = BatchFolders(spark, f"{root}/unique", UNIQUE_VIEW)

    def fold(batch_df: DataFrame, batch: int) -> None:
        if progress.seen.is_committed(batch):
            return
        clock_before = progress.clock_before(batch)
        timed = _timed(batch_df, [*PAIR, "viewed_at"])
        ontime = arrived_before(timed, micros("event_time") + F.lit(lateness_us), clock_before)
        # Copies within the batch don't change which view stands for a session.
        sessions = _with_sessions(open_sessions.read(before=batch), progress.seen.unseen(ontime, batch_df, batch), gap_us).persist()
        clock_after = _clock_after(timed, clock_before)
        final = _is_final(clock_after, gap_us, lateness_us)
        unique.write(batch, sessions.where(final).select(
            "product", "user_id", F.col("_last_viewed_at").alias("viewed_at")))
        open_sessions.commit(batch, sessions.where(~final))
        publish(batch)
        progress.commit(batch, clock_after, batch_df)
        sessions.unpersist()

    consume(log_stream(spark, landing), fold, f"{root}/checkpoints/views", trigger)
    return unique, open_sessions


def unique_views_so_far(unique: BatchFolders, open_sessions: VersionedTable) -> DataFrame:
    """Final session rows plus the rows of sessions that are still open."""
    still_open = open_sessions.read().select("product", "user_id",
                                             F.col("_last_viewed_at").alias("viewed_at"))
    return unique.read().unionByName(still_open)


def session_updates_stream(spark: SparkSession, landing: str | DataFrame, root: str,
                           gap_us: int = SESSION_GAP_US, lateness_us: int = SESSION_LATENESS_US,
                           trigger: str | None = None) -> BatchFolders:
    """Low-latency sessions: every batch emits an ``upsert`` for each session it
    creates or changes and a ``delete`` for each session it extends or merges
    away, keyed by (user_id, product, session_start), into ``<root>/changes``.
    ``<root>/sessions`` keeps only the sessions that can still grow."""
    progress = StreamProgress(spark, root)
    open_sessions = VersionedTable(spark, f"{root}/sessions", SESSIONS)
    changes = BatchFolders(spark, f"{root}/changes", SESSION_CHANGE)

    def fold(batch_df: DataFrame, batch: int) -> None:
        if progress.seen.is_committed(batch):
            return
        clock_before = progress.clock_before(batch)
        timed = _timed(batch_df, [*PAIR, "viewed_at"])
        ontime = arrived_before(timed, micros("event_time") + F.lit(lateness_us), clock_before)
        stored = open_sessions.read(before=batch)
        sessions = _with_sessions(stored, progress.seen.fresh(ontime, batch), gap_us).persist()
        was = stored.select(*PAIR, "_start", *[F.col(c).alias(f"{c}_was") for c in SUMMARY[1:]])
        same = F.lit(True)
        for c in SUMMARY[1:]:
            same &= F.col(c).eqNullSafe(F.col(f"{c}_was"))
        end, viewed_at, views = (F.coalesce(c, f"{c}_was") for c in ("_end", "_last_viewed_at", "_views"))
        changes.write(batch, sessions.join(was, [*PAIR, "_start"], "full").where(~same).select(
            F.lit(batch).cast("long").alias("batch_id"),
            F.when(F.col("_end").isNull(), "delete").otherwise("upsert").alias("op"), *PAIR,
            F.timestamp_micros("_start").alias("session_start"), F.timestamp_micros(end).alias("session_end"),
            viewed_at.alias("viewed_at"), views.alias("views")))
        clock_after = _clock_after(timed, clock_before)
        open_sessions.commit(batch, sessions.where(~_is_final(clock_after, gap_us, lateness_us)))
        progress.commit(batch, clock_after, batch_df)
        sessions.unpersist()

    consume(log_stream(spark, landing), fold, f"{root}/checkpoints/views", trigger)
    return changes


def apply_session_changes(changes: DataFrame) -> DataFrame:
    """Current sessions from the change log: the last change per session key,
    unless it is a delete."""
    key = [*PAIR, "session_start"]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct("op", "viewed_at", "session_end", "views"),
                                                "batch_id").alias("_c"))
    return (latest.where(F.col("_c.op") == F.lit("upsert"))
            .select(*key, "_c.session_end", "_c.viewed_at", "_c.views"))


# --- archive, catalog, shoppers, raw decode ---------------------------------------------

def view_archive_stream(spark: SparkSession, landing: str | DataFrame, root: str,
                        trigger: str | None = None) -> BatchFolders:
    """Append one archive document per view record into ``<root>/archive``."""
    seen = SeenRecords(spark, f"{root}/seen")
    archive = BatchFolders(spark, f"{root}/archive", ARCHIVE)

    def fold(batch_df: DataFrame, batch: int) -> None:
        if seen.is_committed(batch):
            return
        archive.write(batch, seen.fresh(batch_df, batch).select(
            doc_id("product-views").alias("doc_id"), "partition_no", "log_offset", "product", "user_id", "viewed_at"))
        seen.commit(batch, batch_df)

    consume(log_stream(spark, landing), fold, f"{root}/checkpoints/archive", trigger)
    return archive


def product_catalog_stream(spark: SparkSession, landing: str | DataFrame, root: str,
                           trigger: str | None = None) -> UpsertIndex:
    """Product index from the changelog: the greatest-offset record per id
    decides; a null value deletes the document."""
    changes = log_stream(spark, landing, "product_changes").where(F.col("product_id").isNotNull())
    latest = (changes.groupBy("product_id")
              .agg(F.max_by(F.struct("product", "changed_at"), "log_offset").alias("_l"))
              .select("product_id", F.col("_l.product.name").alias("name"),
                      F.col("_l.product.category").alias("category"),
                      F.col("_l.changed_at").alias("changed_at"),
                      F.col("_l.product").isNull().alias("deleted")))
    index = UpsertIndex(spark, f"{root}/index", ["product_id"], CATALOG)
    consume(latest, _upsert_settled(index, f"{root}/catalog", deleted="deleted"), f"{root}/checkpoints/catalog", trigger,
            "update")
    return index


def shopper_profile_stream(spark: SparkSession, landing: str | DataFrame, root: str,
                           trigger: str | None = None) -> UpsertIndex:
    """Shopper index: the greatest-offset profile record per shopper."""
    shoppers = log_stream(spark, landing, "shoppers").where(F.col("user_id").isNotNull())
    fields = ["name", "country", "city", "age"]
    latest = (shoppers.groupBy("user_id")
              .agg(F.max_by(F.struct(*fields), "log_offset").alias("_l"))
              .select("user_id", *[F.col(f"_l.{c}").alias(c) for c in fields]))
    index = UpsertIndex(spark, f"{root}/index", ["user_id"], SHOPPER)
    consume(latest, _upsert_settled(index, f"{root}/shoppers"), f"{root}/checkpoints/shoppers", trigger, "update")
    return index


def raw_decode_stream(spark: SparkSession, landing: str | DataFrame, root: str,
                      trigger: str | None = None) -> dict[str, BatchFolders]:
    """Decode landed raw records into typed tables per topic plus a quarantine,
    each written per micro-batch: ``<root>/views``, ``products``, ``users``,
    ``quarantine``."""
    seen = SeenRecords(spark, f"{root}/seen", schemas.RAW_RECORD_KEY, schemas.RAW_RECORDS)
    out = {name: BatchFolders(spark, f"{root}/{name}")
           for name in ("views", "products", "users", "quarantine")}
    out["views"].schema = VIEW_RECORD

    def fold(batch_df: DataFrame, batch: int) -> None:
        if seen.is_committed(batch):
            return
        records = seen.fresh(batch_df, batch).persist()
        out["views"].write(batch, raw_plans.decode_view_records(records))
        out["products"].write(batch, raw_plans.decode_product_records(records))
        out["users"].write(batch, raw_plans.decode_user_records(records))
        out["quarantine"].write(batch, raw_plans.quarantined_records(records))
        seen.commit(batch, records)
        records.unpersist()

    consume(log_stream(spark, landing, "raw_records"), fold, f"{root}/checkpoints/raw", trigger)
    return out
