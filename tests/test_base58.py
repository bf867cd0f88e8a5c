"""Base58Check decoding with Column arithmetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlens.functions.base58 import hex_to_base58check, with_base58check
from ledgerlens.operators.watchlist import convert_watchlist

# Test vectors (address, account, checksum valid); the addresses are illustrations, not
# real reports. The second has a corrupted checksum; from the sixth on they are malformed.
VECTORS = [
    ("TUbrNqiVa7PiGLtAfddxKdxKMjjfowFCic", "0xcc6070325535795c0f443152f0bc9b769f186bd2", True),
    ("TUbrNqiVa7PiGLtAfddxKdxKMjjfowFCid", "0xcc6070325535795c0f443152f0bc9b769f186bd2", False),
    ("T9yD14Nj9j7xAB4dbGeiX9h8unkKHxuWwb", "0x0000000000000000000000000000000000000000", True),
    ("TZJozAg1ruapycCicgz31GxvYJ1FraLjZa", "0xffffffffffffffffffffffffffffffffffffffff", True),
    (" \tTUbrNqiVa7PiGLtAfddxKdxKMjjfowFCic \t", "0xcc6070325535795c0f443152f0bc9b769f186bd2", True),
    (None, None, False),
    ("", None, False),
    ("TUbrNqiVa7PiGLtAfddxKdxKMjjfowFCi0", None, False),
    ("TUbrNqiVa7PiGLtAfddxKdxKMjjfowFCiO", None, False),
    ("TUbrNqiVa7PiGLtAfddxKdxKMjjfowFCiI", None, False),
    ("TUbrNqiVa7PiGLtAfddxKdxKMjjfowFCil", None, False),
    ("TUbrNqiVa7PiGLtAfddxKdxKMjjfowFC", None, False),
    ("0xcc6070325535795c0f443152f0bc9b769f186bd2", None, False),
]


def test_vectors(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in VECTORS], "address string")
    got = [(r["hex_address"], r["checksum_ok"]) for r in convert_watchlist(df).collect()]
    assert got == [(h, ok) for _, h, ok in VECTORS]


def test_encode_decode_round_trip(spark):
    rng = random.Random(11)
    hexes = ["0x" + "".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(500)]
    df = spark.createDataFrame([(hex_to_base58check(h), h) for h in hexes], "address string, want string")
    out = with_base58check(df, "address")
    bad = out.where((F.col("hex_address") != F.col("want")) | ~F.col("checksum_ok")).count()
    assert bad == 0


def test_plan_runs_no_python(spark):
    df = spark.createDataFrame([(VECTORS[0][0],)], "address string")
    plan = convert_watchlist(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_filters_do_not_decode_again(spark, tmp_path):
    path = str(tmp_path / "reports")
    spark.createDataFrame([(a,) for a, _, _ in VECTORS], "address string").write.parquet(path)
    decoded = convert_watchlist(spark.read.parquet(path))
    for condition, rows in (("hex_address IS NOT NULL", 5), ("checksum_ok", 4)):
        kept = decoded.where(condition)
        assert kept.count() == rows
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("aggregate(zip_with") == 5  # one sum for each limb
