"""Keyed hashing, Poisson draws and time helpers."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from oenoml.functions.columns import poisson_cdf, poisson_copies, unit_hash, utc_date


def _u(prefix: str, key: int) -> float:
    return int(hashlib.md5(f"{prefix}{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


def test_unit_hash_matches_md5_definition(spark):
    df = spark.range(0, 2000).select(F.col("id"), unit_hash("split:42:", F.col("id")).alias("u"))
    for row in df.collect():
        assert math.isclose(row["u"], _u("split:42:", row["id"]), rel_tol=0, abs_tol=1e-15)


def test_unit_hash_ignores_partitioning(spark):
    one = spark.range(0, 5000, numPartitions=1).select("id", unit_hash("over:42:", F.col("id")).alias("u"))
    many = spark.range(0, 5000, numPartitions=13).select("id", unit_hash("over:42:", F.col("id")).alias("u"))
    assert sorted(one.collect()) == sorted(many.collect())


def test_poisson_cdf_is_a_distribution():
    for mean in (0.2, 1.5, 9.0, 40.0, 42.49, 91.3, 400.0):
        cdf = poisson_cdf(mean)
        assert all(a <= b for a, b in zip(cdf, cdf[1:]))
        assert cdf[-1] > 1 - 1e-9
        assert math.isclose(cdf[0], math.exp(-mean), rel_tol=1e-12)


def test_poisson_copies_have_the_requested_mean(spark):
    u = unit_hash("sample:7:", F.col("id"))
    mean = spark.range(0, 200_000).select(poisson_copies(u, 1.5).alias("k")).agg(F.avg("k")).first()[0]
    assert abs(mean - 1.5) < 0.02


def test_poisson_copies_match_inverse_cdf_by_brute_force(spark):
    for mean in (2.5, 60.0):
        cdf = poisson_cdf(mean)
        rows = spark.range(0, 3000).select(
            "id", poisson_copies(unit_hash("p:", F.col("id")), mean).alias("k"))
        for r in rows.collect():
            u = _u("p:", r["id"])
            expected = next((k for k, c in enumerate(cdf) if u < c), len(cdf))
            assert r["k"] == expected


def test_utc_date_does_not_depend_on_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    q = "SELECT TIMESTAMP_MICROS(1704067199000000) AS ts"  # 2023-12-31 23:59:59 UTC
    try:
        days = []
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days.append(spark.sql(q).select(utc_date(F.col("ts")).cast("string")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert days == ["2023-12-31"] * 3
