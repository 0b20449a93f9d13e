from pyspark.sql import functions as F

from fixtures import RECORDS, records
from zonelog.operators import dns as ops
from zonelog.operators.relational import select_key_payload
from zonelog.sources.dns import parse_dns_lines, read_delimited, read_dns_records, wide_line_is_malformed


def _counts(df, key, value="n"):
    return {r[key]: r[value] for r in df.collect()}


def _ids(df):
    return sorted(r.record_id for r in df.select("record_id").collect())


def test_level_histogram(spark):
    assert _counts(ops.domain_level_histogram(records(spark)), "level") == {0: 1, 2: 9, 3: 4, 4: 1}


def test_records_per_ip(spark):
    got = _counts(ops.records_per_ip(records(spark)), "ip")
    assert got == {"192.0.2.1": 3, "192.0.2.7": 1, "2001:DB8::1": 1, "2001:db8::1": 1}


def test_kind_counts(spark):
    assert _counts(ops.name_kind_counts(records(spark)), "counter") == {"IP": 1, "URL": 14, "MISSING": 2}
    assert _counts(ops.rdata_kind_counts(records(spark)), "counter") == {"IP": 6, "URL": 9, "MISSING": 2}


def test_self_references(spark):
    assert _ids(ops.self_referencing_cnames(records(spark))) == [6, 7]


def test_cnames_to_ip(spark):
    assert _ids(ops.cnames_to_ip(records(spark))) == [9, 10, 15]


def test_audits(spark):
    got = _counts(ops.self_cname_audit(records(spark)), "counter")
    assert got == {"NOT_CNAME": 7, "MISSING_NAME_AND_RNAME": 1, "MISSING_NAME": 1,
                   "MISSING_RNAME": 1, "YES": 2, "NO": 5}
    got = _counts(ops.cname_ip_audit(records(spark)), "counter")
    assert got == {"NOT_CNAME": 7, "MISSING_RNAME": 2, "YES": 3, "NO": 5}


def test_audit_laws(spark):
    df = records(spark)
    for audit in (ops.self_cname_audit, ops.cname_ip_audit, ops.name_kind_counts, ops.rdata_kind_counts):
        assert sum(r.n for r in audit(df).collect()) == len(RECORDS)
    ip_total = sum(r.n for r in ops.records_per_ip(df).collect())
    assert ip_total == _counts(ops.rdata_kind_counts(df), "counter")["IP"]


def test_screen_missing_fields(spark):
    got = {r.record_id: r.reject_reason for r in ops.screen_missing_fields(records(spark)).collect()}
    assert got[15] == "MISSING_NAME" and got[16] == "MISSING_RNAME" and got[17] == "MISSING_NAME_AND_RNAME"
    assert sum(v is not None for v in got.values()) == 3


def test_top_k_ranks_and_ties(spark):
    top = ops.top_ip_addresses(records(spark), k=3).orderBy("rank").collect()
    assert [(r["rank"], r.ip, r.n) for r in top] == [(1, "192.0.2.1", 3), (2, "192.0.2.7", 1), (3, "2001:DB8::1", 1)]


def test_addresses_per_name(spark):
    got = _counts(ops.addresses_per_name(records(spark)), "name", "joined")
    assert got["v6.example.com."] == "2001:DB8::1;2001:db8::1;"
    assert got["www.example.com."] == "192.0.2.1;"
    assert "*.example.com." not in got


def test_cname_conflicts_and_duplicates(spark):
    rows = RECORDS + [(18, "loop.example.", "A", "192.0.2.3"), (19, "loop.example.", "cname", "x.")]
    df = spark.createDataFrame([(i, n, t, "IN", 300, r) for i, n, t, r in rows],
                               "record_id long, name string, rtype string, rclass string, ttl long, rdata string")
    got = {r.name: (r.cname_records, r.other_records) for r in ops.cname_conflicts(df).collect()}
    assert got == {"loop.example.": (2, 2)}
    dup = ops.duplicate_records(df).collect()
    assert [(d.name, d.copies, d.first_id) for d in dup] == [("loop.example.", 2, 6)]


def test_dangling(spark):
    got = sorted(r.name for r in ops.dangling_cnames(records(spark)).collect())
    # Targets that own no record; loop.example. owns itself.
    assert got == ["Case.example.", "bad.example.", "bare.example.", "ip4.example.", "ip6.example."]


def test_quality_report(spark):
    df = records(spark).union(spark.createDataFrame(
        [(20, " pad.", "a", "IN", -5, ""), (21, "x" * 254, "TYPE65", None, 3_000_000_000, "y")],
        "record_id long, name string, rtype string, rclass string, ttl long, rdata string"))
    got = {r.column_name: r for r in ops.dns_quality_report(df).collect()}
    assert got["name"].nulls == 2 and got["name"].padded == 1 and got["name"].out_of_range == 1
    assert got["rtype"].out_of_range == 1
    assert got["ttl"].out_of_range == 2 and got["ttl"].empty == 0
    assert got["rdata"].empty == 1 and got["rclass"].nulls == 1
    assert all(r.rows == len(RECORDS) + 2 for r in got.values())


# Dump lines made up for the test.
WIDE = [
    "1;www.example.com.;A;IN;300;192.0.2.1;;;;;",
    " 2 ; loop.example. ;CNAME; IN ;300; loop.example. ;;;;;\r",
    "3;short.example.;A",
    ";;;;;;",
    "",
    "; a comment",
    "4;t.example.;TXT;IN;abc;v=spf1;ip4:1.2.3.4",
    "5;big.example.;A;IN;99999999999999999999;10.0.0.1",
]


def test_parse_wide_lines(spark):
    lines = spark.createDataFrame(list(enumerate(WIDE)), "line_id long, line string")
    rows = {r.line_id: r for r in parse_dns_lines(lines).collect()}
    assert (rows[0].name, rows[0].rtype, rows[0].ttl, rows[0].rdata) == ("www.example.com.", "A", 300, "192.0.2.1")
    assert (rows[1].name, rows[1].rclass, rows[1].rdata) == ("loop.example.", "IN", "loop.example.")
    assert rows[2].rdata is None and rows[2].field_count == 3
    assert rows[6].ttl is None and rows[6].rdata == "v=spf1"
    assert rows[7].ttl is None
    malformed = parse_dns_lines(lines).filter(wide_line_is_malformed(parse_dns_lines(lines)))
    assert sorted(r.line_id for r in malformed.collect()) == [2, 3, 4, 5]


def test_parse_short_layout(spark):
    lines = spark.createDataFrame([(0, "www.example.com.;A;IN;300;192.0.2.1"), (1, "x")], "line_id long, line string")
    rows = {r.line_id: r for r in parse_dns_lines(lines, layout="short").collect()}
    assert (rows[0].name, rows[0].ttl, rows[0].rdata) == ("www.example.com.", 300, "192.0.2.1")
    assert (rows[1].name, rows[1].rtype) == ("x", None)


def test_read_delimited_keeps_empty_fields(spark):
    lines = spark.createDataFrame([(0, "a; b ;;"), (1, ""), (2, "\t x\t")], "line_id long, line string")
    got = {r.line_id: list(r.fields) for r in read_delimited(lines).collect()}
    assert got == {0: ["a", "b", "", ""], 1: [""], 2: ["x"]}


def test_read_dns_records_from_text(spark, scratch_dir):
    path = f"{scratch_dir}/dump"
    spark.createDataFrame([(w,) for w in WIDE], "value string").coalesce(1).write.text(path)
    got = read_dns_records(spark, path)
    assert got.count() == len(WIDE)
    assert got.filter(F.col("rtype") == "CNAME").first().name == "loop.example."


def test_raw_line_scans(spark):
    lines = spark.createDataFrame([
        (0, "1;loop.;CNAME;IN;60;loop.;;;;;"),
        (1, "1;x;CNAME;IN;60;y;2;z;CNAME;IN;60;z;"),
        (2, "1;a;CNAME;IN;60;a"),
        (3, "1;a;CNAME;IN;60;b;a;CNAME;IN;60;a;"),
        (4, "1;s;CNAME;IN;60;s;;t;CNAME;IN;1;t;"),
    ], "line_id long, line string")
    # Line 1 holds a second self match after the first; in line 3 the first
    # match takes the ';' the second would need; line 4 matches twice.
    got = sorted(r.line_id for r in ops.grep_self_cnames(lines, keep=("line_id",)).collect())
    assert got == [0, 1, 4, 4]
    short = spark.createDataFrame([(0, "a.;A;IN;300;10.0.0.1"), (1, "b.;A;IN;300;bad addr;A;IN;1;x"),
                                   (2, "c.;AAAA;IN;1;::1"), (3, "d.;a;IN;1;10.0.0.1")], "line_id long, line string")
    got = _counts(ops.a_record_counts(short), "rdata")
    assert got == {"10.0.0.1": 1, "bad addr": 1}
    levels = _counts(ops.first_field_level_histogram(spark.createDataFrame(
        [("a.b.c.d.e.f.g.h.i.j;A",), ("x.y;A",), ("nosemicolon",), (";A",)], "line string")), "level")
    assert levels == {"10": 1, "2": 1}


def test_key_payload_forms(spark):
    lines = spark.createDataFrame([(["a", "k", "c"], "a ; k;c"), (["short"], "short")], "fields array<string>, raw string")
    want = {0: "a", 2: "c", 5: None, "raw": "a ; k;c", "fields": "a;k;c", "rest": "a;c"}
    for payload, value in want.items():
        assert [tuple(r) for r in select_key_payload(lines, 1, payload).collect()] == [("k", value)]
