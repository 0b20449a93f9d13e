"""Shared DuckDB SQL fragments for the result SQL beside each job.

The result SQL states what a job returns in plain SQL over the same
tables; the test suite runs it in DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_V4 = f"{_OCTET}(\\.{_OCTET}){{3}}"
_H = "[0-9A-Fa-f]{1,4}"


def ip_literal_sql(x: str) -> str:
    """DuckDB boolean: ``x`` is an IPv4 or IPv6 literal (null for null)."""
    v6 = f"regexp_replace({x}, ':{_V4}$', ':0:0')"
    return (
        f"(regexp_full_match({x}, '{_V4}') OR ({x} LIKE '%:%' AND ("
        f"regexp_full_match({v6}, '{_H}(:{_H}){{7}}') OR ("
        f"regexp_full_match({v6}, '({_H}(:{_H})*)?::({_H}(:{_H})*)?') AND "
        f"len(regexp_extract_all({v6}, '[0-9A-Fa-f]+')) <= 7))))"
    )


def level_sql(x: str) -> str:
    """DuckDB name depth of ``x``."""
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} = '' THEN 1 "
        f"WHEN rtrim({x}, '.') = '' THEN 0 "
        f"ELSE len(string_split(rtrim({x}, '.'), '.')) END)::INTEGER"
    )


def trim_sql(x: str) -> str:
    """DuckDB trim of characters U+0000 to U+0020 at both ends."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def field_sql(x: str, pos: int) -> str:
    """DuckDB 0-based ';' field of line ``x``, trimmed, null when empty or absent."""
    return f"nullif({trim_sql(f'string_split({x}, chr(59))[{pos + 1}]')}, '')"


def int64_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"
