import os
import random
from datetime import datetime, timedelta

import pytest

from zonelog.operators import catalogue, history, reach, weblogs
from zonelog.plans import catalogue_jobs


def _links(spark, links):
    return spark.createDataFrame(links, "name string, rdata string")


def _distances(links, start):
    """Fewest links from ``start`` to every name it leads to."""
    found, frontier, hops = {start: 0}, {start}, 0
    while frontier:
        hops += 1
        frontier = {b for a, b in links if a in frontier} - found.keys()
        found |= dict.fromkeys(frontier, hops)
    return found


def _random_links(seed, n=30, m=45):
    rnd = random.Random(seed)
    names = [f"n{i:02d}" for i in range(n)]
    return [(rnd.choice(names), rnd.choice([*names, "end1", "end2", "end3"])) for _ in range(m)]


@pytest.mark.parametrize("seed", [1, 2])
def test_reach_matches_a_search_from_every_name(spark, seed):
    links = _random_links(seed)
    addresses = [("end1", "192.0.2.1"), ("end2", "192.0.2.1"), ("n03", "192.0.2.3"), ("alone", "192.0.2.4")]
    names = {n for link in links for n in link} | {name for name, _ in addresses}
    want = {}
    for name in names:
        for reached, hops in _distances(links, name).items():
            for owner, ip in addresses:
                if owner == reached:
                    want[name, ip] = min(hops, want.get((name, ip), hops))
    found = reach.final_addresses(_links(spark, links), spark.createDataFrame(addresses, "name string, ip string"))
    assert sorted(map(tuple, found.collect())) == sorted((n, ip, h) for (n, ip), h in want.items())

    targets = {}
    for name, target in links:
        targets.setdefault(name, set()).add(target)
    want = []
    for name in targets:
        reached = _distances(links, name)
        if any(len(targets.get(r, ())) > 1 for r in reached):
            want.append((name, len(targets[name]), sum(r not in targets for r in reached)))
    assert sorted(map(tuple, reach.chain_fan_out(_links(spark, links)).collect())) == sorted(want)


def test_loops_have_no_ends_and_plain_chains_do_not_branch(spark):
    links = [("a", "b"), ("b", "a"), ("b", "b"), ("into", "a"), ("x", "y"), ("y", "z"), ("x", "y")]
    assert sorted(map(tuple, reach.chain_fan_out(_links(spark, links)).collect())) == [
        ("a", 1, 0), ("b", 2, 0), ("into", 1, 0)
    ]
    assert reach.chain_fan_out(_links(spark, [])).isEmpty()


def _answers(spark, rows):
    return spark.createDataFrame(rows, "name string, rdata string, seen_at timestamp, answer_id long")


def test_periods_of_a_name_that_spans_many_ranges(spark):
    start, rnd = datetime(2026, 9, 20), random.Random(5)
    rows, want = [], []
    for name, turns in (("hot", 40), ("steady", 1), ("pair", 2)):
        at, target = start, "t0"
        for period in range(1, turns + 1):
            target = rnd.choice([t for t in ("t0", "t1", "t2") if t != target])
            times = [at + timedelta(seconds=i // 2) for i in range(rnd.choice([1, 2, 90]))]
            rows += [(name, target, t, len(rows) + i) for i, t in enumerate(times)]
            want.append((name, period, target, times[0], times[-1], len(times)))
            at = times[-1] + timedelta(seconds=rnd.choice([0, 5]))
    rnd.shuffle(rows)
    assert sorted(map(tuple, history.target_periods(_answers(spark, rows)).collect())) == sorted(want)
    assert history.target_periods(_answers(spark, [])).isEmpty()


def test_canonical_records_merge_spellings(spark):
    rows = [
        (" WWW.Example.\t", "a", "in", 60, "192.0.2.1"),
        ("www.example", "A", "IN", 30, "192.0.2.1 "),
        ("www.example.", "A", None, None, "192.0.2.1"),
        ("www.example.", "A", "", None, "192.0.2.1"),
        ("alias.example", "cname", "IN", 5, "WWW.example"),
        ("text.example.", "TXT", "IN", 5, "Keep Case"),
        ("", "A", "IN", 5, "192.0.2.1"),
        ("no-data.example.", "A", "IN", 5, " "),
        ("no-type.example.", None, "IN", 5, "x"),
    ]
    records = spark.createDataFrame(rows, "name string, rtype string, rclass string, ttl long, rdata string")
    merged = catalogue.merged_records(catalogue.canonical_records(records))
    assert sorted(map(str, map(tuple, merged.collect()))) == sorted(map(str, [
        ("www.example.", "A", "IN", "192.0.2.1", 30, 2),
        ("www.example.", "A", None, "192.0.2.1", None, 2),
        ("alias.example.", "CNAME", "IN", "www.example.", 5, 1),
        ("text.example.", "TXT", "IN", "Keep Case", 5, 1),
    ]))


def test_merging_writes_every_row_either_clean_or_rejected(spark, odd_dir, scratch_dir):
    merged = catalogue_jobs.merged_dns_records(spark, odd_dir, scratch_dir)
    rejected = spark.read.parquet(os.path.join(scratch_dir, "rejected"))
    rows = sum(
        spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")).count() for t in ("dns_records", "dns_lines", "dns_short_lines")
    )
    assert merged.groupBy().sum("copies").first()[0] + rejected.count() == rows
    assert {r.source for r in rejected.select("source").distinct().collect()} == {"dns_records", "dns_lines", "dns_short_lines"}
    assert rejected.where("source_id IS NULL AND source <> 'dns_records'").isEmpty()


def test_service_targets(spark):
    rows = [
        (1, "z.example.", "MX", "10 Mail.Example"),
        (2, "z.example.", "NS", "alias.example."),
        (3, None, "SRV", "0 5 443 gone.example. "),
        (4, "z.example.", "NS", " "),
        (5, "z.example.", "NS", None),
        (6, "mail.example.", "A", None),
        (7, "ALIAS.example", "CNAME", "mail.example."),
        (8, "alias.example.", "A", "192.0.2.1"),
        (9, "z.example.", "ns", "mail.example."),
    ]
    records = spark.createDataFrame(rows, "record_id long, name string, rtype string, rdata string")
    assert sorted(map(tuple, catalogue.service_targets(records).collect())) == [
        (1, "z.example.", "MX", "Mail.Example", "ok"),
        (2, "z.example.", "NS", "alias.example.", "alias"),
        (3, None, "SRV", "gone.example.", "no_address"),
        (4, "z.example.", "NS", None, "no_target"),
        (5, "z.example.", "NS", None, "no_target"),
    ]


def _requests(spark, rows):
    start = datetime(2026, 10, 1)
    return spark.createDataFrame(
        [(f, o, ip, None if s is None else start + timedelta(seconds=s), uri, status, ref) for f, o, ip, s, uri, status, ref in rows],
        "log_file string, byte_offset long, ip string, ts timestamp, uri string, status int, referer string",
    )


def test_visits_count_for_the_referer_of_their_first_request(spark):
    rows = [
        ("b", 0, "c1", 59, "/", 200, "later"),
        ("a", 9, "c1", 59, "/", 200, "first"),
        ("a", 1, "c1", 61, "/", 200, "other"),
        ("a", 2, "c1", 4000, "/", 200, "first"),
        ("a", 3, "c2", 10, "/", 200, None),
        ("a", 4, "c2", 20, "/", 200, "first"),
        ("a", 5, "c3", 20, "/", 200, "-"),
        ("a", 6, "c3", None, "/", 200, "first"),
    ]
    assert sorted(map(tuple, weblogs.visit_sources(_requests(spark, rows)).collect())) == [
        ("-", 1, 1, 1, 1), ("first", 2, 4, 1, 1)
    ]


def test_broken_links_count_clients_of_failed_requests_only(spark):
    rows = [
        ("a", 1, "c1", 5, "/gone", 404, "r"),
        ("a", 2, "c1", None, "/gone", 404, "r"),
        ("a", 3, "c2", 9, "/gone", 200, "r"),
        ("a", 4, "c2", 9, "/there", 200, "r"),
        ("a", 5, "c2", 9, "/gone", 404, "-"),
        ("a", 6, "c2", 9, "/gone", 404, None),
        ("a", 7, "c2", None, "/Gone", 404, "r"),
    ]
    assert sorted(map(tuple, weblogs.broken_links(_requests(spark, rows)).collect())) == [
        ("r", "/Gone", 1, 1, 1, None), ("r", "/gone", 3, 2, 1, datetime(2026, 10, 1, 0, 0, 5))
    ]
