"""Operators checked against brute-force pandas versions on rows the tests build."""

from __future__ import annotations

import random
import re
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from starmart.operators import global_rank, keep_last, top_k

from tests.conftest import raw_dir


def test_keep_last_picks_the_last_row_whatever_the_split(spark):
    rnd = random.Random(3)
    data = [(f"k{rnd.randrange(40)}", rnd.randrange(1000), i) for i in range(3000)]
    # one hot key holding a third of the rows
    data += [("hot", i, 3000 + i) for i in range(1500)]
    want = {}
    for k, v, order in data:
        want[k] = v
    for parts in (1, 7, 23):
        df = spark.createDataFrame(data, "k string, v int, o int").repartition(parts)
        got = {r.k: r.v for r in keep_last(df, ["k"], "o").collect()}
        assert got == want


def test_global_rank_matches_sorted_running_sum(spark):
    rnd = random.Random(5)
    data = [(f"s{i:04d}", float(rnd.randrange(50))) for i in range(500)]
    df = spark.createDataFrame(data, "id string, v double").repartition(9)
    got = global_rank(df, [F.desc("v"), F.asc("id")], "rank", running={"cum": "v"}, totals=True)
    got = got.toPandas().sort_values("rank").reset_index(drop=True)
    want = pd.DataFrame(data, columns=["id", "v"]).sort_values(["v", "id"], ascending=[False, True])
    want = want.reset_index(drop=True)
    assert list(got["id"]) == list(want["id"])
    assert list(got["rank"]) == list(range(1, len(data) + 1))
    assert list(got["cum"]) == list(want["v"].cumsum())
    assert set(got["_total_cum"]) == {want["v"].sum()}


def test_top_k_breaks_ties_by_the_given_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1), ("d", 3)], "n string, c int")
    got = top_k(df, [F.desc("c"), F.asc("n")], 2, rank_col="rank").collect()
    assert [(r.n, r.rank) for r in got] == [("d", 1), ("a", 2)]


def test_csv_keep_last_survives_file_splits(spark, tmp_path):
    from starmart.plans.dimensions import build_dim_seller
    from starmart.sources.raw import RawTables

    # made-up sellers: 400 ids, each written 50 times with a changing city
    lines = ["seller_id,seller_zip_code_prefix,seller_city,seller_state"]
    last = {}
    for i in range(20000):
        sid = f"s{i % 400:03d}"
        city = f"city {i}"
        lines.append(f"{sid},{i % 90000:05d},{city},SP")
        last[sid] = city.title()
    (tmp_path / "sellers.csv").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        raw = RawTables(spark, str(tmp_path), fmt="csv")
        assert raw.sellers.rdd.getNumPartitions() > 10
        got = {r.seller_id: r.city for r in build_dim_seller(raw.sellers).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == last


def test_neighbours_match_lag_and_lead_with_a_hot_group(spark):
    from pyspark.sql import Window

    from starmart.operators.sequence import neighbours

    rnd = random.Random(11)
    data = [(f"g{rnd.randrange(30)}", i, rnd.randrange(5)) for i in range(2000)]
    data += [("hot", 10_000 + i, i % 3) for i in range(3000)]  # one group with most rows
    df = spark.createDataFrame(data, "g string, t int, v int").repartition(5)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = neighbours(df, "g", "t", ["v"])
        assert got.select("g").rdd.getNumPartitions() > 1
        got = {(r.g, r.t): (r._prev, r._next) for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    w = Window.partitionBy("g").orderBy("t")
    want = df.select(
        "g", "t", F.lag(F.struct("t", "v")).over(w).alias("p"), F.lead(F.struct("t", "v")).over(w).alias("n")
    )
    for r in want.collect():
        p, n = got[(r.g, r.t)]
        assert (p is None and r.p is None) or tuple(p) == tuple(r.p)
        assert (n is None and r.n is None) or tuple(n) == tuple(r.n)


def test_neighbours_skip_empty_partitions(spark):
    from starmart.operators.sequence import neighbours

    data = [("a", 1, 10), ("a", 5, 11), ("b", 2, 12), ("a", 9, 13), ("c", 1, 14)]
    df = spark.createDataFrame(data, "g string, t int, v int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        got = {(r.g, r.t): (r._prev, r._next) for r in neighbours(df, "g", "t", ["v"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got[("a", 1)] == (None, (5, 11))
    assert got[("a", 5)] == ((1, 10), (9, 13))
    assert got[("a", 9)] == ((5, 11), None)
    assert got[("b", 2)] == (None, None)
    assert got[("c", 1)] == (None, None)


def test_neighbours_of_the_rows_left_are_found_in_place(spark, monkeypatch):
    from pyspark.sql import Window

    from starmart.operators import sequence

    saved = []
    monkeypatch.setattr(sequence, "checkpointed", lambda df: saved.append(1) or df.localCheckpoint())
    data = [("hot", i, i % 3) for i in range(600)] + [(f"g{i % 40}", i, i % 5) for i in range(400)]
    data += [(None, 1, 1), (None, 2, 2), ("null", None, 1), ("null", 3, None), ("once", 7, 2)]
    df = spark.createDataFrame(data, "g string, t int, v int").repartition(5)
    left = (F.col("t").isNull() | (F.col("t") < 100) | (F.col("t") > 450)) & F.col("v").isNotNull()
    found = sequence.neighbours(df, "g", "t", ["v"], part="range")
    assert found.columns == ["g", "t", "v", "range", "_prev", "_next"]
    assert found.select("range").distinct().count() > 1
    found = sequence.neighbours(found.drop("_prev", "_next").where(left), "g", "t", ["v"], part="range")
    w = Window.partitionBy("g").orderBy("t")
    here = F.struct("t", "v")
    want = df.where(left).select("g", "t", "v", F.lag(here).over(w), F.lead(here).over(w))
    assert Counter(map(tuple, found.drop("range").collect())) == Counter(map(tuple, want.collect()))
    assert len(saved) == 1
