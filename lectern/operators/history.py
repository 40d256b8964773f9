"""What was known about a book when it was rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.catalog_quality import explicit


def score_so_far(ratings: DataFrame, block: str = "day") -> DataFrame:
    """Each rating beside the number and the mean of the book's explicit scores from before its time.

    Ratings at the same time don't count for each other. Ratings without a time count for none, and have NULL in both
    columns; ``mean_before`` is NULL as well if nothing came before.

    Sums up to the start of a ``block`` of time come from one row per book and block; only the rest of
    a block is summed row by row. So a book with a large share of all ratings is spread over its blocks.
    """
    score = F.when(explicit(F.col("rating")), F.col("rating"))
    rows = ratings.select("user_id", "isbn", "rating", "rated_at", F.date_trunc(block, "rated_at").alias("block"), F.unix_micros("rated_at").alias("at"))
    earlier = Window.partitionBy("isbn").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.where("rated_at is not null").groupBy("isbn", "block").agg(F.count(score).alias("n"), F.sum(score).alias("total"))
    before = blocks.select("isbn", "block", F.sum("n").over(earlier).alias("n_earlier"), F.sum("total").over(earlier).alias("total_earlier"))
    within = Window.partitionBy("isbn", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    placed = rows.where("rated_at is not null").withColumns({"n_within": F.count(score).over(within), "total_within": F.sum(score).over(within)})
    n, total = (F.coalesce(f"{name}_earlier", F.lit(0)) + F.coalesce(f"{name}_within", F.lit(0)) for name in ("n", "total"))
    known = placed.join(before, ["isbn", "block"]).select("user_id", "isbn", "rating", "rated_at", n.alias("n_before"), F.try_divide(total, n).alias("mean_before"))
    nothing = [F.lit(None).cast("bigint").alias("n_before"), F.lit(None).cast("double").alias("mean_before")]
    return known.union(rows.where("rated_at is null").select("user_id", "isbn", "rating", "rated_at", *nothing))
