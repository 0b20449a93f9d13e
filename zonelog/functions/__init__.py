"""Column expressions used by the readers and operators."""

from zonelog.functions.names import (
    address_kind,
    domain_level,
    is_ip_literal,
    is_ip_written_as_name,
    trim_control,
    url_host,
)
from zonelog.functions.numbers import parse_int32, parse_int64

__all__ = [
    "address_kind",
    "domain_level",
    "is_ip_literal",
    "is_ip_written_as_name",
    "parse_int32",
    "parse_int64",
    "trim_control",
    "url_host",
]
