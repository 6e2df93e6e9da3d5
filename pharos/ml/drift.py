"""Distance between the feature values of scoring requests and those of the training dataset.

Both sides are first reduced to counts of distinct values, so later steps follow the number of distinct values and
not of rows. The dataset's side is worked out once, whatever the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharos.functions.numbers import to_number


def _values(df: DataFrame, keep: list[str], columns: dict[str, F.Column], kind: str) -> DataFrame:
    """``keep, feature, v, n``: how often each non-null value of each feature occurs."""
    if not columns:
        return df.select(*keep, F.lit("").alias("feature"), F.lit(None).cast(kind).alias("v"), F.lit(0).alias("n")).limit(0)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), v.cast(kind).alias("v")) for c, v in columns.items()])
    return df.select(*keep, F.inline(pairs)).filter("v IS NOT NULL").groupBy(*keep, "feature", "v").agg(F.count(F.lit(1)).alias("n"))


def _numeric(sent: DataFrame, known: DataFrame) -> DataFrame:
    """Largest difference of the two cumulative shares, per month and feature.

    Between two sent values only the dataset's share moves, and only upwards, so it suffices to compare at each sent
    value and just below it.
    """
    points = known.unionByName(sent.select("feature", "v", F.lit(0).cast("long").alias("n"))).groupBy("feature", "v").agg(F.sum("n").alias("m"))
    points = points.select("feature", "v", "m", F.sum("m").over(Window.partitionBy("feature").orderBy("v")).alias("upto"),
                           F.sum("m").over(Window.partitionBy("feature")).alias("all"))
    month = Window.partitionBy("month", "feature")
    both = sent.join(points, ["feature", "v"]).withColumns({
        "sent_upto": F.sum("n").over(month.orderBy("v")), "sent_all": F.sum("n").over(month)})
    known_all = F.nullif("all", F.lit(0))
    at = F.abs(F.col("sent_upto") / F.col("sent_all") - F.col("upto") / known_all)
    below = F.abs((F.col("sent_upto") - F.col("n")) / F.col("sent_all") - (F.col("upto") - F.col("m")) / known_all)
    return both.groupBy("month", "feature").agg(F.sum("n").alias("values"), F.max(F.greatest(at, below)).alias("distance"))


def _categorical(sent: DataFrame, known: DataFrame) -> DataFrame:
    """Half the summed differences of the shares, which is one less what both sides share."""
    all_known = known.groupBy("feature").agg(F.sum("n").alias("all"))
    all_sent = sent.groupBy("month", "feature").agg(F.sum("n").alias("values"))
    common = (sent.join(known.withColumnRenamed("n", "m"), ["feature", "v"]).join(all_known, "feature").join(all_sent, ["month", "feature"])
              .groupBy("month", "feature").agg(F.sum(F.least(F.col("n") / F.col("values"), F.col("m") / F.col("all"))).alias("common")))
    distance = F.when(F.col("all") > 0, F.greatest(F.lit(0.0), 1 - F.coalesce("common", F.lit(0.0))))
    return (all_sent.join(all_known, "feature", "left").join(common, ["month", "feature"], "left")
            .select("month", "feature", "values", distance.alias("distance")))


def monthly_distance(records: DataFrame, dataset: DataFrame, roles: list[tuple[str, str]]) -> DataFrame:
    """``month, feature, role, values, distance`` for every feature in every month of ``records``.

    ``records`` has ``month`` and ``fields`` (a map of texts). Nulls, absent features and unreadable numbers are left
    out. The distance lies between 0 (same distribution) and 1, and is null when a side has no values.
    """
    months = records.select("month").distinct()
    names = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(r).alias("role")) for c, r in roles])
    numbers, texts = ([c for c, r in roles if r == role] for role in ("numeric", "categorical"))
    field = lambda c: F.col("fields")[c]
    found = _numeric(_values(records, ["month"], {c: to_number(field(c)) for c in numbers}, "double"),
                     _values(dataset, [], {c: F.col(c) for c in numbers}, "double"))
    found = found.unionByName(_categorical(_values(records, ["month"], {c: field(c) for c in texts}, "string"),
                                           _values(dataset, [], {c: F.col(c) for c in texts}, "string")))
    return months.select("month", F.inline(names)).join(found, ["month", "feature"], "left").select(
        "month", "feature", "role", F.coalesce("values", F.lit(0)).cast("long").alias("values"), "distance")
