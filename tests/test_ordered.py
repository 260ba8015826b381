"""Running aggregates and hot joins against plain Python."""

import random

from pyspark.sql import functions as F

from loglens.operators.ordered import join_hot, running


def test_running_sums_of_a_hot_key_and_null_keys(spark):
    rng = random.Random(3)
    data = [(rng.choice(["a", "a", "a", "b", None]), i, rng.randrange(-9, 9)) for i in range(3000)]
    got = running(spark.createDataFrame(data, "k string, at int, v long").repartition(5), ["k"], ["at"], {"v": F.sum})
    sums, expected = {}, []
    for k, at, v in data:
        sums[k] = sums.get(k, 0) + v
        expected.append((k, at, sums[k]))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_running_maximum_backwards(spark):
    rows = spark.createDataFrame([(1, 1, None), (1, 2, 5), (1, 3, None), (2, 1, None)], "k int, at int, v int")
    got = running(rows, ["k"], [F.desc("at")], {"v": F.max})
    assert sorted(map(tuple, got.collect())) == [(1, 1, 5), (1, 2, 5), (1, 3, None), (2, 1, None)]


def test_hot_join_is_a_left_join(spark):
    many = spark.createDataFrame([(k, i) for i in range(4000) for k in ([1] if i % 3 else [i])], "k int, i int")
    one = spark.createDataFrame([(k, str(k)) for k in range(0, 4000, 2)] + [(1, "hot")], "k int, name string")
    got = sorted(map(tuple, join_hot(many, one, ["k"]).collect()))
    names = dict(map(tuple, one.collect()))
    assert got == sorted((k, i, names.get(k)) for k, i in map(tuple, many.collect()))
