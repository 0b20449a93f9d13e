"""Readers that turn raw lines into typed tables, and writers for results."""

from zonelog.sources.access_log import (
    ACCESS_RECORD_COLUMNS,
    parse_access_lines,
    read_access_log,
    typed_access_records,
)
from zonelog.sources.dns import (
    DNS_RECORD_COLUMNS,
    parse_dns_lines,
    read_delimited,
    read_dns_records,
    split_fields,
)
from zonelog.sources.tables import load_table

__all__ = [
    "ACCESS_RECORD_COLUMNS",
    "DNS_RECORD_COLUMNS",
    "load_table",
    "parse_access_lines",
    "parse_dns_lines",
    "read_access_log",
    "read_delimited",
    "read_dns_records",
    "split_fields",
    "typed_access_records",
]
