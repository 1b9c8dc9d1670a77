from pyspark.sql import functions as F

from coinlens.llm.membership import likely_among


def test_no_key_is_lost_and_most_others_go(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") > 0, F.xxhash64("id")).alias("key"), "id")
    keys = rows.filter("id % 10 = 0").select(F.col("key").alias("k"))
    passed = {r["id"] for r in likely_among(rows, F.col("key"), keys, "k").collect()}
    assert passed >= set(range(10, 200_000, 10)) and 0 not in passed
    assert len(passed) < 20_000 + 0.1 * 180_000
    assert likely_among(rows, F.col("key"), keys.limit(0), "k").count() == 0
