"""Plan shape: no Python evaluation, no cartesian products, pushdown reaches
the scan, and row-level filters need no shuffle."""

import os

import pytest

from table_sets import data_root
from zonelog.plans import alias_jobs, dns_jobs, dump_jobs, graph_jobs, log_jobs

SF = os.path.join(data_root(), "sf0.001")

JOBS = [
    dns_jobs.dns_name_depth_report, dns_jobs.ip_address_record_report, dns_jobs.self_cname_audit,
    dns_jobs.dangling_cnames, dns_jobs.top_ip_addresses, dns_jobs.dns_quality_report,
    dump_jobs.dns_dump_ingest, dump_jobs.grep_self_cnames, dump_jobs.cname_lines_sorted,
    alias_jobs.alias_target_pairs, alias_jobs.alias_chain_report, alias_jobs.unpaired_alias_report,
    alias_jobs.alias_chains_all, log_jobs.parse_access_log, log_jobs.referer_count_report,
    log_jobs.access_log_quality_report, log_jobs.client_sessions, log_jobs.referer_host_records,
    log_jobs.approx_top_referers, graph_jobs.alias_resolution,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, job):
    plan = _plan(job(spark, SF))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


@pytest.mark.parametrize("job", [dns_jobs.self_referencing_cname_report, dns_jobs.cname_to_ip_report,
                                 dns_jobs.cname_records, dns_jobs.domain_levels, log_jobs.request_times])
def test_row_filters_do_not_shuffle(spark, job):
    assert "Exchange" not in _plan(job(spark, SF))


def test_filter_and_columns_reach_the_scan(spark):
    plan = _plan(dns_jobs.cname_records(spark, SF))
    assert "PushedFilters: [IsNotNull(rtype), EqualTo(rtype,CNAME)]" in plan
    plan = _plan(dns_jobs.domain_levels(spark, SF))
    assert "ReadSchema: struct<record_id:bigint,name:string>" in plan


def test_log_grammar_runs_once_per_line(spark):
    plan = _plan(log_jobs.parse_access_log(spark, SF))
    assert plan.count("regexp_replace(line") == 1


@pytest.mark.parametrize("job,scans", [
    (alias_jobs.alias_chain_report, 1),
    (alias_jobs.unpaired_alias_report, 1),
    (log_jobs.referer_host_records, 2),
])
def test_each_table_is_read_once(spark, job, scans):
    df = job(spark, SF)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == scans
