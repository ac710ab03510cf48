"""Batch jobs: run a report over landed logs and write it where it is read.

Each job takes the folder of landed logs and a target folder. Index targets
are versioned tables (``viewstream.sinks.versioned``): every run of a report
is a new version of the whole index, so a document whose key has left the
report is gone; the product index is updated and deleted from key by key.
Archives only ever gain documents they lack, and published logs gain records.

Usage::

    python -m viewstream.jobs <job> <logs folder> <target folder> [--strict] [--master local[8]]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.operators.records import latest_by_key
from viewstream.plans import catalog, categories, inputs, leaderboards, publish, raw, sessions, windows, words
from viewstream.session import build_session, ensure_utc, scratch_folder
from viewstream.sinks.records import write_records
from viewstream.sinks.versioned import BatchFolders, UpsertIndex, VersionedTable
from viewstream.sources import tables


def _next_run(index: VersionedTable) -> int:
    latest = index.latest()
    return 0 if latest is None else latest + 1


def replace(spark: SparkSession, report: DataFrame, target: str, key: list[str]) -> None:
    """Make the index hold the documents of ``report`` and no others."""
    index = UpsertIndex(spark, target, key)
    index.replace(_next_run(index), report)


def upsert(spark: SparkSession, df: DataFrame, target: str, key: list[str], deleted: str) -> None:
    """Replace the documents of the keys in ``df``, or remove those flagged ``deleted``.

    The merge uses its input several times, so it is computed once and read back.
    """
    staged = scratch_folder(spark, "updates")
    df.write.parquet(staged)
    index = UpsertIndex(spark, target, key)
    index.upsert(_next_run(index), spark.read.schema(df.schema).parquet(staged), deleted)


def append_new(spark: SparkSession, df: DataFrame, target: str, key: list[str]) -> BatchFolders:
    """Append, as a new batch folder, the rows whose ``key`` the target lacks."""
    table = BatchFolders(spark, target, df.schema)
    last = table.last_batch()
    table.write(0 if last is None else last + 1, df.join(table.read().select(*key), key, "left_anti"))
    return table


def run_word_count(spark: SparkSession, logs: str, target: str) -> None:
    """Stage word rows, read them back, count them and index one document per word."""
    staged = f"{target}/staging"
    words.book_words(tables.book_texts(spark, logs)).write.mode("overwrite").parquet(staged)
    counts = words.count_words(spark.read.schema("word string, title string").parquet(staged))
    replace(spark, counts, f"{target}/index", ["word"])


def run_category_count(spark: SparkSession, logs: str, target: str) -> None:
    counts = categories.category_count(tables.product_views(spark, logs), tables.product_changes(spark, logs))
    replace(spark, counts, target, ["category"])


def run_category_top_products(spark: SparkSession, logs: str, target: str) -> None:
    boards = leaderboards.category_top_products_nested(tables.product_views(spark, logs),
                                                       tables.product_changes(spark, logs))
    replace(spark, boards, target, ["category"])


def run_daily_category_leaderboards(spark: SparkSession, logs: str, target: str) -> None:
    """Refresh the stored boards day by day, from the first day that changed."""
    leaderboards.maintain_daily_boards(spark, tables.product_views(spark, logs),
                                       tables.product_changes(spark, logs), target)


def run_product_best_window(spark: SparkSession, logs: str, target: str) -> None:
    replace(spark, windows.product_best_window(tables.product_views(spark, logs)), target, ["product"])


def run_best_window_documents(spark: SparkSession, logs: str, target: str) -> None:
    replace(spark, windows.best_window_documents(tables.product_views(spark, logs)), target, ["key"])


def run_category_count_documents(spark: SparkSession, logs: str, target: str) -> None:
    docs = categories.category_count_documents(tables.product_views(spark, logs),
                                               tables.product_changes(spark, logs))
    replace(spark, docs, target, ["key"])


def run_unique_product_views(spark: SparkSession, logs: str, target: str) -> None:
    unique = sessions.unique_product_views(tables.product_views(spark, logs))
    replace(spark, unique, target, ["product", "user_id", "viewed_at"])


def run_view_archive(spark: SparkSession, logs: str, target: str) -> None:
    append_new(spark, publish.view_archive(tables.product_views(spark, logs)), target, ["doc_id"])


def run_clean_views(spark: SparkSession, logs: str, target: str) -> None:
    inputs.clean_views(tables.product_views(spark, logs)).write.mode("overwrite").parquet(target)


def run_current_products(spark: SparkSession, logs: str, target: str) -> None:
    table = VersionedTable(spark, target)
    table.commit(_next_run(table), catalog.current_products(tables.product_changes(spark, logs)))


def _decode(decode: Callable[[DataFrame, bool], DataFrame], topic: str):
    def job(spark: SparkSession, logs: str, target: str, strict: bool = False) -> None:
        records = tables.raw_records(spark, logs)
        decode(records, strict).write.mode("overwrite").parquet(f"{target}/valid")
        raw.quarantine(raw.checked_records(records, topic)).write.mode("overwrite").parquet(
            f"{target}/quarantine")
    return job


run_decode_view_records = _decode(raw.decode_view_records, "product-views")
run_decode_product_records = _decode(raw.decode_product_records, "products")
run_decode_user_records = _decode(raw.decode_user_records, "users")


def run_product_index_from_raw(spark: SparkSession, logs: str, target: str) -> None:
    """Upsert the latest decodable value per key and delete keys whose latest is null."""
    decoded = raw.decode_product_records(tables.raw_records(spark, logs)).where(F.col("record_key").isNotNull())
    latest = latest_by_key(decoded, "record_key", "log_offset", ["deleted", "id", "name", "category"])
    upsert(spark, latest, target, ["record_key"], deleted="deleted")


def run_category_count_from_raw(spark: SparkSession, logs: str, target: str) -> None:
    records = tables.raw_records(spark, logs)
    raw.quarantined_records(records).write.mode("overwrite").parquet(f"{target}/quarantine")
    replace(spark, raw.category_count_from_raw(records), f"{target}/index", ["category"])


def _publish(make: Callable[[DataFrame], DataFrame], table: str):
    def job(spark: SparkSession, logs: str, target: str) -> None:
        write_records(make(tables.read_table(spark, logs, table)), target)
    return job


run_publish_views = _publish(publish.publish_views, "product_views")
run_publish_products = _publish(publish.publish_products, "product_changes")
run_publish_shoppers = _publish(publish.publish_shoppers, "shoppers")
run_publish_books = _publish(publish.publish_books, "book_texts")

JOBS: dict[str, Callable[..., None]] = {
    "word_count": run_word_count,
    "category_count": run_category_count,
    "category_top_products": run_category_top_products,
    "daily_category_leaderboards": run_daily_category_leaderboards,
    "product_best_window": run_product_best_window,
    "best_window_documents": run_best_window_documents,
    "category_count_documents": run_category_count_documents,
    "unique_product_views": run_unique_product_views,
    "view_archive": run_view_archive,
    "clean_views": run_clean_views,
    "current_products": run_current_products,
    "decode_view_records": run_decode_view_records,
    "decode_product_records": run_decode_product_records,
    "decode_user_records": run_decode_user_records,
    "product_index_from_raw": run_product_index_from_raw,
    "category_count_from_raw": run_category_count_from_raw,
    "publish_views": run_publish_views,
    "publish_products": run_publish_products,
    "publish_shoppers": run_publish_shoppers,
    "publish_books": run_publish_books,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("logs")
    parser.add_argument("target")
    parser.add_argument("--strict", action="store_true", help="fail on the first undecodable record")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    ensure_utc(spark)
    job = JOBS[args.job]
    if args.job.startswith("decode_"):
        job(spark, args.logs, args.target, strict=args.strict)
    else:
        job(spark, args.logs, args.target)


if __name__ == "__main__":
    main()
