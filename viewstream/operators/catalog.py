"""The product catalog as a table: current values and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstream.operators.records import latest_by_key


def current_catalog(changes: DataFrame) -> DataFrame:
    """Current value of every product: the greatest-offset record per id wins,
    and a product whose latest value is null (a delete) is absent.

    Columns: product_id, name, category, changed_at.
    """
    latest = latest_by_key(changes, "product_id", "log_offset", ["product", "changed_at"])
    return (latest.where(F.col("product").isNotNull())
            .select("product_id",
                    F.col("product.name").alias("name"),
                    F.col("product.category").alias("category"),
                    "changed_at"))


def listed_products(catalog: DataFrame) -> DataFrame:
    """Catalog rows usable for category reports: a non-null category."""
    return catalog.where(F.col("category").isNotNull())


def product_versions(changes: DataFrame) -> DataFrame:
    """Validity interval of every product version, in log order per product.

    A version is valid from its record time until the record time of the
    product's next record (a new value or a delete); the last one is open.
    Deletes themselves give no row.
    """
    w = Window.partitionBy("product_id").orderBy("log_offset")
    records = (changes.where(F.col("product_id").isNotNull())
               .select("product_id", "partition_no", "log_offset", "changed_at", "product")
               .dropDuplicates(["partition_no", "log_offset"]))
    return (records
            .withColumn("valid_to", F.lead("changed_at").over(w))
            .where(F.col("product").isNotNull())
            .select("product_id", "log_offset",
                    F.col("product.name").alias("name"),
                    F.col("product.category").alias("category"),
                    F.col("changed_at").alias("valid_from"),
                    "valid_to"))
