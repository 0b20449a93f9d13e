import math
import os

from pyspark.sql import functions as F

from table_sets import data_root
from zonelog.functions.names import domain_level, is_ip_literal
from zonelog.plans import dns_jobs, log_jobs


def _sf(name):
    return os.path.join(data_root(), name)


def test_distinct_estimates_within_five_percent(spark):
    for d in (_sf("sf0.01"), _sf("odd")):
        arch = spark.read.parquet(f"{d}/access_archive.parquet").filter(F.col("referer").isNotNull())
        exact = {r.referer: r.c for r in arch.groupBy("referer").agg(F.count_distinct("ip").alias("c")).collect()}
        est = {r.referer: r.clients_estimate for r in log_jobs.approx_unique_clients_per_referer(spark, d).collect()}
        assert est.keys() == exact.keys()
        assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
        recs = spark.read.parquet(f"{d}/dns_records.parquet").filter(
            F.col("name").isNotNull() & is_ip_literal(F.col("rdata")))
        exact = {r.rdata: r.c for r in recs.groupBy("rdata").agg(F.count_distinct("name").alias("c")).collect()}
        est = {r.ip: r.names_estimate for r in dns_jobs.approx_distinct_names_per_ip(spark, d).collect()}
        assert est.keys() == exact.keys()
        assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_heavy_hitters_bounds(spark):
    for d in (_sf("sf0.01"), _sf("odd")):
        arch = spark.read.parquet(f"{d}/access_archive.parquet").filter(F.col("referer").isNotNull())
        exact = {r.referer: r["count"] for r in arch.groupBy("referer").count().collect()}
        n = sum(exact.values())
        got = {r.referer: r.n_estimate for r in log_jobs.approx_top_referers(spark, d).collect()}
        assert {k for k, v in exact.items() if v >= 0.01 * n} <= got.keys()
        assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_quantile_rank_error(spark):
    d = _sf("sf0.01")
    sizes = sorted(r.size for r in spark.read.parquet(f"{d}/access_archive.parquet")
                   .filter("size >= 0").select("size").collect())
    n = len(sizes)
    for r in log_jobs.approx_response_size_quantiles(spark, d).collect():
        lo, hi = math.floor((r.q - 0.01) * n), math.ceil((r.q + 0.01) * n)
        first = sizes.index(r.size_value)
        last = n - 1 - sizes[::-1].index(r.size_value)
        assert first <= hi and last + 1 >= lo


def test_sampled_histogram_tolerance(spark):
    d = _sf("sf0.1")
    recs = spark.read.parquet(f"{d}/dns_records.parquet").filter(F.col("name").isNotNull())
    exact = {r.level: r["count"] for r in recs.groupBy(domain_level(F.col("name")).alias("level")).count().collect()}
    got = {r.level: r.n_estimate for r in dns_jobs.sampled_level_histogram(spark, d).collect()}
    for level, e in exact.items():
        if e >= 10_000:
            assert abs(got[level] - e) <= 4 * math.sqrt(99 * e) + 100
