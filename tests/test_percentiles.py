"""Exact percentiles against sorting, in groups of very different size."""

import math

from pyspark.sql import functions as F

from airstream.operators.summaries import exact_percentiles

PERCENTS = (0, 5, 50, 95, 100)


def test_exact_percentiles_of_large_small_and_tied_groups(spark):
    # Group 0 holds most rows, group 1 mostly equal values, the others one to fourteen values each.
    rows = (spark.range(0, 150_000, numPartitions=6)
            .select(F.when(F.col("id") < 120_000, 0).when(F.col("id") < 149_895, 1).otherwise(F.floor(F.sqrt((F.col("id") - 149_895) * 2.0)) + 2).alias("g"),
                    ((F.col("id") * 7919) % 100_003).alias("v"))
            .select("g", F.when((F.col("g") == 1) & (F.col("v") % 10 > 0), -3.5).otherwise(F.col("v") / 8 - 5000).alias("v")))
    groups = {}
    for g, v in rows.collect():
        groups.setdefault(g, []).append(v)
    expected = {g: [sorted(vs)[max(math.ceil(p * len(vs) / 100), 1) - 1] for p in PERCENTS] for g, vs in groups.items()}
    assert min(map(len, groups.values())) == 1
    got = exact_percentiles(rows, "g", "v", PERCENTS).collect()
    assert {r["g"]: r["percentiles"] for r in got} == expected and len(got) == len(expected)
    assert exact_percentiles(rows.limit(0), "g", "v", PERCENTS).count() == 0
