"""Where the viewers of each category come from, kept up while views, products and shoppers all change.

The result is a join of three logs. It is kept by differences: views per product and
shopper are summed up per category and shopper, and these per category and country.
A batch moves only what it touches: new views are added, the views of a product that changes its
category leave the old one for the new one, and a shopper who changes country takes
along what they viewed. A category and country with no views left is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstream import schemas
from viewstream.plans import raw
from viewstream.sinks.versioned import BatchFolders, UpsertIndex
from viewstream.streaming.batches import consume, log_stream, with_added, with_newest
from viewstream.streaming.seen import SeenRecords

CATEGORY_AUDIENCE_SQL = f"""
WITH views AS ({raw.DECODE_VIEW_RECORDS_SQL}), products AS ({raw.PRODUCT_INDEX_FROM_RAW_SQL}),
profiles AS (SELECT record_key, country FROM ({raw.DECODE_USER_RECORDS_SQL}) WHERE record_key IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1)
SELECT category, country, count(*) AS views, count(DISTINCT user_id) AS shoppers
FROM views JOIN products ON product = products.record_key LEFT JOIN profiles ON user_id = profiles.record_key
WHERE category IS NOT NULL AND user_id IS NOT NULL
GROUP BY category, country
"""


def _table(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


TEXT, NUMBER = T.StringType(), T.LongType()
PRODUCT = _table(product=TEXT, category=TEXT, log_offset=NUMBER)
SHOPPER = _table(user_id=TEXT, country=TEXT, log_offset=NUMBER)
PRODUCT_VIEWS = _table(product=TEXT, user_id=TEXT, views=NUMBER)
CATEGORY_VIEWS = _table(category=TEXT, user_id=TEXT, views=NUMBER)
# A place is a country with "=" before it, or empty where the country is not known: keys are never null.
AUDIENCE = _table(category=TEXT, place=TEXT, views=NUMBER, shoppers=NUMBER)


def place(country: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), country), F.lit(""))


class CategoryAudience:
    """The state of the job below ``root``: what each log holds now, the two sums, and the result."""

    def __init__(self, spark: SparkSession, root: str):
        self.seen = SeenRecords(spark, f"{root}/seen", schemas.RAW_RECORD_KEY, schemas.RAW_RECORDS)
        self.products = UpsertIndex(spark, f"{root}/products", ["product"], PRODUCT)
        self.shoppers = UpsertIndex(spark, f"{root}/shoppers", ["user_id"], SHOPPER)
        self.of_products = UpsertIndex(spark, f"{root}/product_views", ["product", "user_id"], PRODUCT_VIEWS)
        self.of_categories = UpsertIndex(spark, f"{root}/category_views", ["category", "user_id"], CATEGORY_VIEWS)
        self.audience = UpsertIndex(spark, f"{root}/audience", ["category", "place"], AUDIENCE)
        self.quarantine = BatchFolders(spark, f"{root}/quarantine")

    def read(self) -> DataFrame:
        """category, country (null if not known), views and shoppers."""
        country = F.when(F.col("place") != "", F.substring("place", 2, 1 << 30))
        return self.audience.read().select("category", country.alias("country"), "views", "shoppers")

    def add(self, index: UpsertIndex, batch: int, changes: DataFrame, sums: list[str]) -> None:
        """Add ``changes`` to the sums in ``index``, and delete keys without views."""
        total = changes.groupBy(*index.key).agg(*[F.sum(c).alias(c) for c in sums])
        index.upsert(batch, with_added(index, batch, total, sums).withColumn("gone", F.col("views") == 0), "gone")

    def fold(self, records: DataFrame, batch: int) -> None:
        """Take up the ``records`` of a batch that are new."""
        after = batch + 1
        self.quarantine.write(batch, raw.quarantined_records(records))
        latest = raw.decode_product_records(records).where("record_key IS NOT NULL")
        self.products.upsert(batch, with_newest(self.products, batch, latest.select(
            F.col("record_key").alias("product"), "category", "log_offset")))
        latest = raw.decode_user_records(records).where("record_key IS NOT NULL")
        self.shoppers.upsert(batch, with_newest(self.shoppers, batch, latest.select(
            F.col("record_key").alias("user_id"), "country", "log_offset")))

        views = (raw.decode_view_records(records).where("product IS NOT NULL AND user_id IS NOT NULL")
                 .groupBy("product", "user_id").agg(F.count(F.lit(1)).alias("views")))
        self.of_products.upsert(batch, with_added(self.of_products, batch, views, ["views"]))

        # New views count under the present category; those of a moved product leave the former one for it.
        listed = self.products.changes(batch).where("NOT deleted").select("product", "category")
        former = self.products.read(before=batch).select("product", F.col("category").alias("former"))
        moved = listed.join(former, "product", "left").where(~F.col("category").eqNullSafe(F.col("former")))
        earlier = self.of_products.read(before=batch).join(moved, "product")
        present = self.products.read(before=after).select("product", "category")
        self.add(self.of_categories, batch, (
            views.join(present, "product").select("category", "user_id", "views")
            .unionByName(earlier.select("category", "user_id", "views"))
            .unionByName(earlier.select(F.col("former").alias("category"), "user_id", (-F.col("views")).alias("views")))
            .where("category IS NOT NULL")), ["views"])

        # All rows of a shopper who moved, and all others that changed, leave their place and enter the new one.
        moved = self.shoppers.changes(batch).select("user_id")
        touched = (self.of_categories.changes(batch).select("category", "user_id").unionByName(
            self.of_categories.read(before=after).join(moved, "user_id", "left_semi").select("category", "user_id")).distinct())

        def places(before: int, sign: int) -> DataFrame:
            countries = self.shoppers.read(before=before).select("user_id", "country")
            return (self.of_categories.read(before=before).join(touched, ["category", "user_id"], "left_semi")
                    .join(countries, "user_id", "left")
                    .select("category", place(F.col("country")).alias("place"), (sign * F.col("views")).alias("views"),
                            F.lit(sign).cast("long").alias("shoppers")))

        self.add(self.audience, batch, places(batch, -1).unionByName(places(after, 1)), ["views", "shoppers"])


def category_audience_stream(spark: SparkSession, landing: str | DataFrame, root: str, trigger: str | None = None) -> CategoryAudience:
    """Views and different shoppers per category and country, from the raw log of views, products and users.

    Categories and countries are the present ones, also for views that came before the product or the
    profile. Records that cannot be decoded go to ``<root>/quarantine``, unchanged, with the reason.
    """
    state = CategoryAudience(spark, root)

    def fold(batch_df: DataFrame, batch: int) -> None:
        if state.seen.is_committed(batch):
            return
        records = state.seen.fresh(batch_df, batch).persist()
        state.fold(records, batch)
        state.seen.commit(batch, records)
        records.unpersist()

    consume(log_stream(spark, landing, "raw_records"), fold, f"{root}/checkpoints/raw", trigger)
    return state
