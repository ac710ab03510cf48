"""Blocked running aggregates equal a brute-force pandas computation on random rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from viewstream.operators.prefix import dense_index, in_ranges, prior_max, running_count, running_sum


def random_rows(seed: int, n: int = 3000) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    return pd.DataFrame({
        "k": rng.choice(["a", "b", "c"], size=n, p=[0.7, 0.2, 0.1]),
        "t": rng.integers(0, 500, size=n),
        "seq": np.arange(n),
        "v": np.where(rng.random(n) < 0.1, np.nan, rng.integers(0, 10_000, size=n)),
    })


def test_running_count_and_sum_match_brute_force(spark):
    pdf = random_rows(1)
    df = spark.createDataFrame(pdf.assign(v=pdf["v"].fillna(0).astype("int64")))
    block = F.floor(F.col("t") / F.lit(37))
    got = running_count(df, ["k"], block, [F.col("t"), F.col("seq")]).toPandas().set_index("seq")["count"]
    ordered = pdf.sort_values(["t", "seq"])
    expected = ordered.groupby("k").cumcount() + 1
    assert (got.sort_index() == expected.sort_index()).all()
    summed = running_sum(df, "v", block, [F.col("t"), F.col("seq")], out="s", keys=["k"]).toPandas().set_index("seq")["s"]
    expected_sum = ordered.assign(v=ordered["v"].fillna(0)).groupby("k")["v"].cumsum()
    assert (summed.sort_index() == expected_sum.sort_index().astype("int64")).all()


def test_running_count_with_peers(spark):
    pdf = random_rows(2)
    df = spark.createDataFrame(pdf.drop(columns="v"))
    got = running_count(df, ["k"], F.floor(F.col("t") / F.lit(50)), [F.col("t")], include_peers=True)
    got = got.toPandas().set_index("seq")["count"].sort_index()
    expected = pdf.apply(lambda r: int(((pdf["k"] == r["k"]) & (pdf["t"] <= r["t"])).sum()), axis=1)
    assert (got.values == expected.values).all()


def test_prior_max_matches_brute_force(spark):
    pdf = random_rows(3)
    df = spark.createDataFrame(pdf)
    got = prior_max(df, F.col("v"), F.floor(F.col("t") / F.lit(23)), [F.col("t"), F.col("seq")], out="m")
    got = got.toPandas().set_index("seq")["m"].sort_index()
    ordered = pdf.sort_values(["t", "seq"])
    # The maximum over all earlier rows, skipping missing values.
    expected = ordered["v"].expanding().max().shift(1)
    assert np.allclose(got.values, expected.sort_index().values, equal_nan=True)


def test_dense_index_numbers_each_value_once(spark):
    values = [f"id{i % 997}" for i in range(5000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "key string")
    got = dense_index(df, "key", buckets=8).toPandas()
    assert sorted(got["idx"]) == list(range(997))
    assert got["key"].nunique() == 997


def test_ranges_of_one_minute_are_balanced(spark):
    """A bulk load: all rows share one minute, and still spread over all ranges."""
    rows = spark.range(20000).select(F.timestamp_seconds(F.lit(60)).alias("at"), F.lit("w").alias("k"), "id")
    ranges = in_ranges(rows.repartition(7), ["at", "id"], 8)
    sizes = [r["count"] for r in ranges.groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 20000 / 8
    counted = running_count(ranges, ["k"], F.col("_range"), [F.col("id")])
    assert counted.where("count != id + 1").isEmpty()
