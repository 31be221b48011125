import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.ordering import top_k_per_group, with_global_position


def test_global_position_matches_full_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, id int").repartition(7)
    order = [F.col("k").desc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in with_global_position(df, order, num_partitions=5).collect()}
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert got == {r[1]: i for i, r in enumerate(want)}


def test_top_k_per_group_with_hot_group(spark):
    rows = [("hot", i) for i in range(5000)] + [("cold", i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(8)
    got = top_k_per_group(df, ["g"], [F.col("v").desc()], 4).collect()
    by = {}
    for r in got:
        by.setdefault(r["g"], []).append((r["rank"], r["v"]))
    assert sorted(by["hot"]) == [(1, 4999), (2, 4998), (3, 4997), (4, 4996)]
    assert sorted(by["cold"]) == [(1, 2), (2, 1), (3, 0)]
    plan = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc()))).where("rn <= 4")
    assert "WindowGroupLimit" in plan._jdf.queryExecution().executedPlan().toString()
