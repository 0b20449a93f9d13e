"""One clean catalogue of DNS records from several sources, and checks of what they point at."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelog.functions.names import trim_control
from zonelog.operators.dns import CNAME
from zonelog.operators.graph import Rounds

ADDRESS_TYPES = ["A", "AAAA"]
SERVICE_TYPES = ["NS", "MX", "SRV"]
#: Types whose data is nothing but a host name.
NAME_VALUED_TYPES = [CNAME, "NS", "PTR"]


def ascii_lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(c: Column) -> Column:
    return F.translate(c, string.ascii_lowercase, string.ascii_uppercase)


def canonical_name(c: Column) -> Column:
    """The name in lower-case ASCII letters with a final dot."""
    low = ascii_lower(c)
    return F.when(low.endswith("."), low).otherwise(F.concat(low, F.lit(".")))


def canonical_records(records: DataFrame) -> DataFrame:
    """The records with trimmed values in one spelling; an empty value becomes null.

    Needs ``name, rtype, rclass, rdata`` and keeps all other columns. Types and
    classes are upper-cased. Names are lower-cased and end in a dot, also where
    they are the data of a record; other data keeps its text.
    """
    trimmed = records.withColumns(
        {c: F.nullif(trim_control(F.col(c)), F.lit("")) for c in ("name", "rtype", "rclass", "rdata")}
    )
    spelled = trimmed.withColumns(
        {"name": canonical_name(F.col("name")), "rtype": ascii_upper(F.col("rtype")), "rclass": ascii_upper(F.col("rclass"))}
    )
    points_at_name = F.col("rtype").isin(NAME_VALUED_TYPES)
    return spelled.withColumn("rdata", F.when(points_at_name, canonical_name(F.col("rdata"))).otherwise(F.col("rdata")))


def is_usable() -> Column:
    """Whether a canonical record has a name, a type and data."""
    return F.col("name").isNotNull() & F.col("rtype").isNotNull() & F.col("rdata").isNotNull()


def merged_records(records: DataFrame) -> DataFrame:
    """``name, rtype, rclass, rdata, ttl, copies``: each usable canonical record once, with its least ttl."""
    return records.filter(is_usable()).groupBy("name", "rtype", "rclass", "rdata").agg(
        F.min("ttl").alias("ttl"), F.count(F.lit(1)).alias("copies")
    )


def service_targets(records: DataFrame) -> DataFrame:
    """``record_id, name, rtype, target, verdict`` for each name server, mail and service record.

    ``target`` is the last word of the data. The verdict is the first that fits:
    ``no_target``, ``alias`` (the target owns a CNAME record), ``ok`` (it owns an
    address) or ``no_address``. All three questions about a target are answered by
    one table of flags per name. It is written before the join, so that records
    sharing one target can be split over tasks.
    """
    flags = (
        records.filter(F.col("rtype").isin(CNAME, *ADDRESS_TYPES) & (F.col("name") != ""))
        .groupBy(canonical_name(F.col("name")).alias("host"))
        .agg(F.max(F.col("rtype") == CNAME).alias("is_alias"))
    )
    known = Rounds(records.sparkSession, "targets").settle(flags)
    words = F.filter(F.split("rdata", " "), lambda w: w != "")
    services = records.filter(F.col("rtype").isin(SERVICE_TYPES)).select(
        "record_id", "name", "rtype", F.try_element_at(words, F.lit(-1)).alias("target")
    )
    verdict = (
        F.when(F.col("target").isNull(), "no_target")
        .when(F.col("is_alias"), "alias")
        .when(~F.col("is_alias"), "ok")
        .otherwise("no_address")
    )
    return services.join(known, canonical_name(F.col("target")) == F.col("host"), "left").select(
        "record_id", "name", "rtype", "target", verdict.alias("verdict")
    )
