"""Which values are found together in rows, relative to how common they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import top_k_per_group
from quarry.session import materialize


def related_values(rows: DataFrame, values: str, k: int = 10) -> DataFrame:
    """For each value, the ``k`` others with the largest share of common rows: ``value, rank, related, both_rows, similarity``.

    ``values`` is an array of strings; a value repeated in a row counts once.
    ``similarity`` is the number of rows with both over that with either. Ties
    go to more common rows, then to byte order.

    Pairs are made inside each row, so a value that most rows have is one
    element of each and no key of a join between rows. Many pairs can be left
    out before they are counted. A row with more than ``k`` values shows how
    similar the ``k`` nearest of a value are at least: they share this row, and
    together they are in no more rows than both are in. A pair whose sizes alone
    keep it below that for both its values is in neither list.
    """
    rows = rows.select(F.array_distinct(values).alias("values")).withColumn("row", F.monotonically_increasing_id())
    rows = materialize(rows.select("row", F.explode("values").alias("value")).filter("value is not null"), "value-rows")
    sizes = rows.groupBy("value").agg(F.count("*").alias("n"))
    # Of each row, the values from the rarest to the most common.
    ranked = rows.join(sizes, "value").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("all"))

    def least(n, at):
        """What the similarity of the k-th nearest value is at least: the k-th rarest other one is a place further for the first k."""
        return F.coalesce(1 / (n + F.when(at < k, F.col("after")).otherwise(F.col("upto")) - 1), F.lit(0.0))

    one = ranked.select("all", F.get("all", F.lit(k))["n"].alias("after"), F.get("all", F.lit(k - 1))["n"].alias("upto"), F.posexplode("all").alias("at", "a"))
    rest = F.slice("all", F.col("at") + 2, F.size("all"))
    two = one.select("at", "a", "after", "upto", F.posexplode(rest).alias("further", "b"))
    nearest = F.least(least(F.col("a.n"), F.col("at")), least(F.col("b.n"), F.col("at") + F.col("further") + 1))
    pairs = two.filter(F.col("a.n") / F.col("b.n") >= nearest)
    counts = pairs.groupBy(F.col("a.value").alias("x"), F.col("b.value").alias("y"), F.col("a.n").alias("nx"), F.col("b.n").alias("ny")).agg(F.count("*").alias("both_rows"))
    found = counts.withColumn("similarity", F.col("both_rows") / (F.col("nx") + F.col("ny") - F.col("both_rows")))
    sides = F.array(F.struct(F.col("x").alias("value"), F.col("y").alias("related")), F.struct(F.col("y").alias("value"), F.col("x").alias("related")))
    found = found.select(F.explode(sides).alias("s"), "both_rows", "similarity").select("s.*", "both_rows", "similarity")
    order = [F.col("similarity").desc(), F.col("both_rows").desc(), F.col("related").asc()]
    return top_k_per_group(found, ["value"], order, k).select("value", "rank", "related", "both_rows", "similarity")
