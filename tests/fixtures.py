"""Small hand-built tables covering the edge cases of the DNS jobs."""

from pyspark.sql import SparkSession

RECORD_SCHEMA = "record_id long, name string, rtype string, rclass string, ttl long, rdata string"

# (record_id, name, rtype, rdata); class IN and TTL 300 throughout.
RECORDS = [
    (1, "www.example.com.", "A", "192.0.2.1"),
    (2, "example.com.", "A", "192.0.2.1"),
    (3, "v6.example.com.", "AAAA", "2001:db8::1"),
    (4, "v6.example.com.", "AAAA", "2001:DB8::1"),
    (5, "*.example.com.", "TXT", "192.0.2.1"),
    (6, "loop.example.", "CNAME", "loop.example."),
    (7, "loop.example.", "CNAME", "loop.example."),
    (8, "Case.example.", "CNAME", "case.example."),
    (9, "ip4.example.", "CNAME", "192.0.2.7."),
    (10, "ip6.example.", "CNAME", "2001:db8::7."),
    (11, "bare.example.", "CNAME", "192.0.2.7"),
    (12, "bad.example.", "CNAME", "192.0.2.256."),
    (13, "203.0.113.5", "PTR", "host.example."),
    (14, ".", "NS", "ns.example."),
    (15, None, "CNAME", "192.0.2.9."),
    (16, "void.example.", "CNAME", None),
    (17, None, "CNAME", None),
]

# Alias edges name -> rdata, all CNAME.
ALIAS_EDGES = [
    ("a", "b"), ("a2", "b"), ("b", "c"), ("c", "d"), ("c", "d2"),
    ("d", "e"), ("p", "q"), ("q", "c"), ("s", "s"), ("x", "y"),
]


def records(spark: SparkSession):
    rows = [(i, n, t, "IN", 300, r) for i, n, t, r in RECORDS]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def alias_records(spark: SparkSession, edges=ALIAS_EDGES):
    rows = [(i, n, "CNAME", "IN", 300, r) for i, (n, r) in enumerate(edges, 1)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)
