"""Relations that must hold between jobs on the stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from table_sets import data_root
from zonelog.plans import alias_jobs, dns_jobs, graph_jobs, log_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request):
    return os.path.join(data_root(), request.param)


def _counter(df, counter):
    rows = df.filter(F.col("counter") == counter).collect()
    return rows[0].n if rows else 0


def test_reports_match_their_audits(spark, d):
    assert dns_jobs.self_referencing_cname_report(spark, d).count() == _counter(dns_jobs.self_cname_audit(spark, d), "YES")
    assert dns_jobs.cname_to_ip_report(spark, d).count() == _counter(dns_jobs.cname_ip_audit(spark, d), "YES")
    rows = spark.read.parquet(f"{d}/dns_records.parquet").count()
    for audit in (dns_jobs.self_cname_audit, dns_jobs.cname_ip_audit, dns_jobs.name_kind_counts, dns_jobs.rdata_kind_counts):
        assert audit(spark, d).agg(F.sum("n")).first()[0] == rows
    ip_total = dns_jobs.ip_address_record_report(spark, d).agg(F.sum("n")).first()[0]
    assert ip_total == _counter(dns_jobs.rdata_kind_counts(spark, d), "IP")


def test_levels_agree(spark, d):
    depth = {r.level: r.n for r in dns_jobs.dns_name_depth_report(spark, d).collect()}
    distinct = {r.level: (r.names, r.records) for r in dns_jobs.distinct_names_per_level(spark, d).collect()}
    assert {k: v[1] for k, v in distinct.items()} == depth
    assert all(names <= records for names, records in distinct.values())


def test_pair_join_is_inside_full_join(spark, d):
    pairs = alias_jobs.alias_target_pairs(spark, d)
    full = alias_jobs.alias_target_join_all(spark, d)
    assert pairs.exceptAll(full).count() == 0
    assert pairs.count() == pairs.select("key").distinct().count()


def test_linked_aliases_are_records(spark, d):
    recs = spark.read.parquet(f"{d}/dns_records.parquet").select(F.col("name").alias("n0"), F.col("rdata").alias("n1"))
    linked = alias_jobs.linked_aliases(spark, d)
    assert linked.join(recs, ["n0", "n1"], "left_anti").count() == 0
    chains = alias_jobs.alias_chains_all(spark, d)
    assert chains.select("n1").join(linked.select("n1"), "n1", "left_anti").count() == 0


def test_unpaired_count_law(spark, d):
    out = alias_jobs.unpaired_alias_report(spark, d)
    edges = alias_jobs.line_edges(spark, d)
    side1 = edges.select(F.col("name").alias("key"))
    side2 = edges.select(F.col("rdata").alias("key"))
    both = side1.distinct().join(side2.distinct(), "key").count()
    assert out.count() == side1.count() + side2.count() - 2 * both


def test_walk_laws(spark, d):
    res = graph_jobs.alias_resolution(spark, d)
    hist = graph_jobs.alias_depth_histogram(spark, d)
    assert hist.agg(F.sum("names")).first()[0] == res.count()
    assert res.filter((F.col("status") == "cycle") & (F.col("hops") < 1)).count() == 0
    cycles = graph_jobs.alias_cycles(spark, d)
    assert cycles.filter(F.col("shortest_cycle") < 1).count() == 0
    comps = graph_jobs.alias_components(spark, d)
    centres = comps.filter(F.col("vertex") == F.col("component"))
    assert centres.count() == comps.select("component").distinct().count()
    assert comps.groupBy("component").agg(F.countDistinct("size").alias("k")).filter("k > 1").count() == 0


def test_log_laws(spark, d):
    q = {r.metric: r.n for r in log_jobs.access_log_quality_report(spark, d).collect()}
    assert q["no_match"] + q["bad_request"] + q["ok"] == q["rows"]
    both = log_jobs.referer_counts_all_sources(spark, d)
    assert both.filter(F.col("archived") > F.col("n")).count() == 0
    sessions = log_jobs.client_sessions(spark, d).agg(F.sum("requests")).first()[0]
    timed = log_jobs.access_log_ingest(spark, d).filter(F.col("ts").isNotNull()).count()
    assert sessions == timed
    rl = log_jobs.redelivered_lines(spark, d).agg(F.sum("repeated")).first()[0]
    assert rl == q["repeated_rows"]
