"""Operators over typed DNS records.

Records have at least ``name, rtype, rclass, ttl, rdata``. Strings compare
exactly as stored: case, trailing dots and surrounding spaces matter, and
order is by UTF-8 bytes. Every aggregate here is a partial aggregate before
the shuffle followed by a final one, so hot keys are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelog.functions.names import (
    address_kind,
    domain_level,
    is_ip_literal,
    is_ip_written_as_name,
)
from zonelog.operators.relational import concat_values, top_k

CNAME = "CNAME"
RECORD_COLUMNS = ["record_id", "name", "rtype", "rclass", "ttl", "rdata"]


# ---------------------------------------------------------------- columns


def with_domain_level(df: DataFrame, col: str = "name", out: str = "level") -> DataFrame:
    """Add the depth of ``col`` (see ``domain_level``)."""
    return df.withColumn(out, domain_level(F.col(col)))


def with_address_kind(df: DataFrame, col: str, out: str = "addr_kind") -> DataFrame:
    """Add 'IP' or 'URL' for ``col`` (null stays null)."""
    return df.withColumn(out, address_kind(F.col(col)))


# ---------------------------------------------------------------- filters


def filter_record_type(df: DataFrame, rtype: str = CNAME) -> DataFrame:
    """Records whose rtype equals ``rtype`` exactly."""
    return df.filter(F.col("rtype") == rtype)


def missing_field_reason(name: Column, rdata: Column) -> Column:
    """Why a record lacks a name or target; null when it has both."""
    return (
        F.when(name.isNull() & rdata.isNull(), F.lit("MISSING_NAME_AND_RNAME"))
        .when(name.isNull(), F.lit("MISSING_NAME"))
        .when(rdata.isNull(), F.lit("MISSING_RNAME"))
    )


def screen_missing_fields(df: DataFrame) -> DataFrame:
    """Add ``reject_reason``: both missing, then name, then rdata; else null."""
    return df.withColumn("reject_reason", missing_field_reason(F.col("name"), F.col("rdata")))


def filter_ip_rdata(df: DataFrame) -> DataFrame:
    """Records of any type whose rdata is an IP address literal."""
    return df.filter(is_ip_literal(F.col("rdata")))


def self_referencing_cnames(df: DataFrame) -> DataFrame:
    """CNAME records whose name equals their rdata exactly."""
    return filter_record_type(df).filter(
        F.col("name").isNotNull() & F.col("rdata").isNotNull() & (F.col("name") == F.col("rdata"))
    )


def cnames_to_ip(df: DataFrame) -> DataFrame:
    """CNAME records whose rdata is an IP literal followed by exactly one dot."""
    return filter_record_type(df).filter(
        F.col("rdata").isNotNull() & is_ip_written_as_name(F.col("rdata"))
    )


def linkable(df: DataFrame) -> DataFrame:
    """Records with a non-null, non-empty name and rdata."""
    return df.filter(
        F.col("name").isNotNull() & (F.col("name") != "")
        & F.col("rdata").isNotNull() & (F.col("rdata") != "")
    )


# ---------------------------------------------------------------- audits


def _counter_table(df: DataFrame, group: Column, counter: Column) -> DataFrame:
    return (
        df.select(group.alias("counter_group"), counter.alias("counter"))
        .groupBy("counter_group", "counter")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def kind_counts(df: DataFrame, col: str) -> DataFrame:
    """``counter_group, counter, n``: records by address kind of ``col``.

    The counter is 'IP', 'URL' or 'MISSING' (null value); the group is
    'ADDR_TYPE'. Counters that never occur are omitted.
    """
    c = F.col(col)
    return _counter_table(
        df, F.lit("ADDR_TYPE"), F.coalesce(address_kind(c), F.lit("MISSING"))
    )


def name_kind_counts(df: DataFrame) -> DataFrame:
    """Records counted by the address kind of their owner name."""
    return kind_counts(df, "name")


def rdata_kind_counts(df: DataFrame) -> DataFrame:
    """Records counted by the address kind of their rdata."""
    return kind_counts(df, "rdata")


def self_cname_bucket(df: DataFrame) -> tuple[Column, Column]:
    """(group, counter) of the first self-reference audit bucket that fits."""
    name, rdata = F.col("name"), F.col("rdata")
    not_cname = F.coalesce(F.col("rtype") != CNAME, F.lit(True))
    reason = missing_field_reason(name, rdata)
    group = F.when(not_cname | reason.isNotNull(), F.lit("RECORD_INVALID")).otherwise(
        F.lit("SIMILAR")
    )
    counter = (
        F.when(not_cname, F.lit("NOT_CNAME"))
        .when(reason.isNotNull(), reason)
        .when(name == rdata, F.lit("YES"))
        .otherwise(F.lit("NO"))
    )
    return group, counter


def self_cname_audit(df: DataFrame) -> DataFrame:
    """Counts per bucket of the self-referencing CNAME check.

    RECORD_INVALID: NOT_CNAME, MISSING_NAME_AND_RNAME, MISSING_NAME,
    MISSING_RNAME; then SIMILAR: YES or NO.
    """
    group, counter = self_cname_bucket(df)
    return _counter_table(df, group, counter)


def cname_ip_bucket(df: DataFrame) -> tuple[Column, Column]:
    """(group, counter) of the first CNAME-to-IP audit bucket that fits."""
    rdata = F.col("rdata")
    not_cname = F.coalesce(F.col("rtype") != CNAME, F.lit(True))
    invalid = not_cname | rdata.isNull()
    group = F.when(invalid, F.lit("RECORD_INVALID")).otherwise(F.lit("HAS_IP_ADDR"))
    counter = (
        F.when(not_cname, F.lit("NOT_CNAME"))
        .when(rdata.isNull(), F.lit("MISSING_RNAME"))
        .when(is_ip_written_as_name(rdata), F.lit("YES"))
        .otherwise(F.lit("NO"))
    )
    return group, counter


def cname_ip_audit(df: DataFrame) -> DataFrame:
    """Counts per bucket of the CNAME-to-IP check.

    RECORD_INVALID: NOT_CNAME, MISSING_RNAME; then HAS_IP_ADDR: YES or NO.
    """
    group, counter = cname_ip_bucket(df)
    return _counter_table(df, group, counter)


# ---------------------------------------------------------------- aggregates


def domain_level_histogram(df: DataFrame) -> DataFrame:
    """``level, n``: records per owner-name depth; null names are skipped."""
    return (
        df.filter(F.col("name").isNotNull())
        .select(domain_level(F.col("name")).alias("level"))
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_names_per_level(df: DataFrame) -> DataFrame:
    """``level, names, records``: distinct names and records per depth."""
    return (
        df.filter(F.col("name").isNotNull())
        .select("name", domain_level(F.col("name")).alias("level"))
        .groupBy("level")
        .agg(F.count_distinct("name").alias("names"), F.count(F.lit(1)).alias("records"))
    )


def records_per_ip(df: DataFrame) -> DataFrame:
    """``ip, n``: records per IP-literal rdata, by spelling."""
    return (
        filter_ip_rdata(df.select("rdata"))
        .groupBy(F.col("rdata").alias("ip"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def records_per_ip_by_type(df: DataFrame) -> DataFrame:
    """``rtype, ip, n``: records per IP-literal rdata and record type."""
    return (
        filter_ip_rdata(df.select("rtype", "rdata"))
        .groupBy("rtype", F.col("rdata").alias("ip"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_ip_addresses(df: DataFrame, k: int = 100) -> DataFrame:
    """``rank, ip, n``: the k IP literals with the most records."""
    counts = records_per_ip(df)
    return top_k(counts, k, [F.col("n").desc(), F.col("ip").asc()])


def names_per_address(df: DataFrame) -> DataFrame:
    """``ip, names, records``: distinct owner names per IP-literal rdata."""
    return (
        filter_ip_rdata(df.select("name", "rdata").filter(F.col("name").isNotNull()))
        .groupBy(F.col("rdata").alias("ip"))
        .agg(F.count_distinct("name").alias("names"), F.count(F.lit(1)).alias("records"))
    )


def addresses_per_name(df: DataFrame) -> DataFrame:
    """``name, joined``: each name's A and AAAA rdata, sorted, ';'-terminated."""
    rows = df.filter(
        F.col("rtype").isin("A", "AAAA") & F.col("name").isNotNull() & F.col("rdata").isNotNull()
    ).select("name", "rdata")
    return concat_values(rows, "name", "rdata")


def record_type_counts(df: DataFrame) -> DataFrame:
    """``rtype, records, names``: rows and distinct names per record type."""
    return df.groupBy("rtype").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("name").alias("names")
    )


def ttl_summary_per_type(df: DataFrame) -> DataFrame:
    """``rtype, records, min_ttl, max_ttl, mean_ttl`` over rows with a ttl."""
    return (
        df.filter(F.col("ttl").isNotNull())
        .groupBy("rtype")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("ttl").alias("min_ttl"),
            F.max("ttl").alias("max_ttl"),
            F.avg("ttl").cast("double").alias("mean_ttl"),
        )
    )


def cname_fan_in(df: DataFrame, k: int = 100) -> DataFrame:
    """``rank, target, aliases, names``: the k most aliased CNAME targets."""
    counts = (
        filter_record_type(df)
        .filter(F.col("rdata").isNotNull() & (F.col("rdata") != ""))
        .groupBy(F.col("rdata").alias("target"))
        .agg(F.count(F.lit(1)).alias("aliases"), F.count_distinct("name").alias("names"))
    )
    return top_k(counts, k, [F.col("aliases").desc(), F.col("target").asc()])


def cname_conflicts(df: DataFrame) -> DataFrame:
    """``name, cname_records, other_records`` for names with a CNAME and another type."""
    is_cname = (F.col("rtype") == CNAME).cast("long")
    return (
        df.filter(F.col("name").isNotNull() & F.col("rtype").isNotNull())
        .groupBy("name")
        .agg(
            F.sum(is_cname).alias("cname_records"),
            F.sum(1 - is_cname).alias("other_records"),
        )
        .filter((F.col("cname_records") > 0) & (F.col("other_records") > 0))
    )


def dangling_cnames(df: DataFrame) -> DataFrame:
    """``record_id, name, rdata`` of CNAMEs whose target owns no record."""
    candidates = linkable(filter_record_type(df)).select("record_id", "name", "rdata")
    # Without a distinct, both sides are plain shuffles and a hot target can be split.
    owners = df.select(F.col("name").alias("rdata")).filter(F.col("rdata").isNotNull())
    return candidates.join(owners, "rdata", "left_anti").select("record_id", "name", "rdata")


def duplicate_records(df: DataFrame) -> DataFrame:
    """Contents seen more than once: the five fields, ``copies`` and ``first_id``."""
    return (
        df.groupBy("name", "rtype", "rclass", "ttl", "rdata")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("record_id").alias("first_id"))
        .filter(F.col("copies") >= 2)
    )


_PADDED = r"^[\x00-\x20]|[\x00-\x20]\z"


def dns_quality_report(df: DataFrame) -> DataFrame:
    """Per field: rows, nulls, empty, padded and out-of-range counts.

    All counts come from one aggregate over the table; the result is then
    turned into one row per field.
    """

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    aggs = [F.count(F.lit(1)).alias("rows")]
    out_of_range = {
        "name": F.length("name") > 253,
        "rtype": ~F.col("rtype").rlike(r"^[A-Z0-9]*\z"),
        "ttl": (F.col("ttl") < 0) | (F.col("ttl") > 2147483647),
    }
    for c in ("name", "rtype", "rclass", "ttl", "rdata"):
        col = F.col(c)
        aggs.append(count_if(col.isNull()).alias(f"{c}__nulls"))
        if c == "ttl":
            aggs.append(F.lit(0).cast("long").alias(f"{c}__empty"))
            aggs.append(F.lit(0).cast("long").alias(f"{c}__padded"))
        else:
            aggs.append(count_if(col == "").alias(f"{c}__empty"))
            aggs.append(count_if(col.rlike(_PADDED)).alias(f"{c}__padded"))
        rng = out_of_range.get(c)
        aggs.append(
            (count_if(rng) if rng is not None else F.lit(0).cast("long")).alias(f"{c}__range")
        )
    totals = df.agg(*aggs)
    stack = ", ".join(
        f"'{c}', rows, {c}__nulls, {c}__empty, {c}__padded, {c}__range"
        for c in ("name", "rtype", "rclass", "ttl", "rdata")
    )
    return totals.selectExpr(
        f"stack(5, {stack}) AS (column_name, rows, nulls, empty, padded, out_of_range)"
    )


# ---------------------------------------------------------------- raw text scans


def first_field_level_histogram(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``level string, n``: lines per depth of their untrimmed first field."""
    line = F.col(line_col)
    first = F.substring_index(line, ";", 1)
    return (
        lines.filter((F.instr(line, ";") > 0) & (first != ""))
        .select(domain_level(first).cast("string").alias("level"))
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Successive ';A;CLASS;TTL;RDATA' matches, with an optional ';' after RDATA.
A_RECORD_PATTERN = r";A;([^;]+);([^;]+);([^;]+);?"


def a_record_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``rdata, n``: rdata of every type-A match in raw lines."""
    return (
        lines.select(
            F.explode(F.regexp_extract_all(F.col(line_col), F.lit(A_RECORD_PATTERN), 3)).alias(
                "rdata"
            )
        )
        .groupBy("rdata")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Successive ';NAME;CNAME;CLASS;TTL;RDATA;' matches.
CNAME_RECORD_PATTERN = r";([^;]+);CNAME;([^;]+);([^;]+);([^;]+);"


def grep_self_cnames(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines holding CNAME matches whose name equals their rdata, once per match."""
    line = F.col(line_col)
    names = F.regexp_extract_all(line, F.lit(CNAME_RECORD_PATTERN), 1)
    targets = F.regexp_extract_all(line, F.lit(CNAME_RECORD_PATTERN), 4)
    hits = F.filter(F.arrays_zip(names.alias("n"), targets.alias("t")), lambda x: x["n"] == x["t"])
    return lines.filter(line.contains(";CNAME;")).select(
        *keep, line, F.explode(hits).alias("_hit")
    ).drop("_hit")


