"""Cases of interrupted writes, untidy files and large values."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from commerce_lake.functions.json import whole_json
from commerce_lake.functions.ranking import rank_desc


def test_only_one_whole_json_value_is_accepted(spark):
    good = ['{"a":1}', ' {"a":[1,2]}\n', "[1,2]", "3", '"x"', '{"a":"}] junk"}']
    bad = ['{"a":1} junk}', '{"a":1}{"a":2}', "[1] <html>", "[1],[2]", "1} junk", "1] junk", '{"a":1', "", None]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(good + bad)], "k int, v string")
    found = {r.k for r in rows.filter(whole_json("v").isNotNull()).collect()}
    assert found == set(range(len(good)))


def test_ranks_with_many_values_and_ranges(spark):
    df = spark.range(20_000).select("id", F.when(F.col("id") % 97 != 0, F.col("id") * 7919 % 15_013).alias("v"))
    plain = F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).cast("bigint")
    wrong = rank_desc(df, "v", "rk", ranges=500).join(df.select("id", plain.alias("plain")), "id")
    assert wrong.count() == 20_000
    assert wrong.filter("rk <> plain").count() == 0
