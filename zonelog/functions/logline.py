"""The access log line grammar as Spark expressions.

A line is read with one anchored pattern of lazy groups, in the Apache common
or combined log format: host, log name, user, [time], "request", status, then
an optional size, an optional quoted referer and an optional quoted agent,
and trailing whitespace. The whole line must match.

Java regular expressions are used as they are in Spark: '.' excludes CR, LF,
U+0085, U+2028 and U+2029, and \\s is space, tab, LF, VT, FF or CR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelog.functions.numbers import parse_int32, parse_int64

# The combined log format pattern, anchored at both ends. Groups: 1 host,
# 2 log name, 3 user, 4 time, 5 request, 6 status, 7 optional size with its
# leading space, 8 size, 9 optional referer with its space and quotes,
# 10 referer, 11 optional agent with its space and quotes, 12 agent.
LOG_LINE_PATTERN = (
    r'^([^ ]*?) ([^ ]*?) ([^ ]*?) \[(.*?)\] "(.*?)" ([^ ]*?)'
    r'( ([^ ]*?))?( "(.*?)")?( "(.*?)")?\s*\z'
)

# Request time format, e.g. 10/Oct/2000:13:55:36 -0700. The month name is
# matched in any case.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

OUTCOME_OK = "ok"
OUTCOME_NO_MATCH = "no_match"
OUTCOME_BAD_REQUEST = "bad_request"


# Separator for the one-pass form of the groups. A line that contains it
# takes the slower path of one pattern match per group instead.
_SEP = "\uffff"
_ALL_GROUPS = _SEP.join(f"${i}" for i in range(1, 13))
GROUP_COUNT = 12


def log_group(line: Column, index: int) -> Column:
    """Text of one pattern group; empty when the group did not take part."""
    return F.regexp_extract(line, LOG_LINE_PATTERN, index)


def log_groups(line: Column) -> Column:
    """The line's groups as an array; see ``groups_matched`` and ``group_at``.

    The pattern is matched once: the anchored match is replaced by its 12
    groups joined with U+FFFF and the result is split again, so a matching
    line gives 12 elements and any other line one. A group that did not take
    part is empty. Lines that already contain U+FFFF are matched once per
    group instead (null when they do not match), which gives the same result.
    """
    one_pass = F.split(F.regexp_replace(line, LOG_LINE_PATTERN, _ALL_GROUPS), _SEP, -1)
    per_group = F.array(*[log_group(line, i) for i in range(1, GROUP_COUNT + 1)])
    return F.when(~line.contains(_SEP), one_pass).when(line.rlike(LOG_LINE_PATTERN), per_group)


def groups_matched(groups: Column) -> Column:
    """True when ``log_groups`` found a match."""
    return F.coalesce(F.size(groups) == GROUP_COUNT, F.lit(False))


def group_at(groups: Column, index: int) -> Column:
    """1-based group ``index`` from ``log_groups``; null when the line did not match."""
    return F.when(groups_matched(groups), F.get(groups, index - 1))


def optional_group_at(groups: Column, outer: int, inner: int) -> Column:
    """Inner group text, or null when its optional outer group is absent.

    The outer groups always start with a space when present, so an empty
    outer group means absent, while an empty inner group is a real empty
    value.
    """
    return F.when(group_at(groups, outer) != "", group_at(groups, inner))


def request_pieces(request: Column) -> Column:
    """Up to three pieces of the request split on single spaces.

    Trailing empty pieces are dropped first, so 'GET ' gives one piece and
    'GET  /a' gives 'GET', '' and '/a'.
    """
    return F.split(F.regexp_replace(request, r" +\z", ""), " ", 3)


def request_method(request: Column) -> Column:
    return F.get(request_pieces(request), 0)


def request_uri(request: Column) -> Column:
    return F.get(request_pieces(request), 1)


def request_has_uri(request: Column) -> Column:
    """True when the request has at least two pieces."""
    return F.size(request_pieces(request)) >= 2


def request_time(text: Column) -> Column:
    """Strict 'dd/MMM/yyyy:HH:mm:ss Z' parse to an instant; null on failure."""
    # The format alone would also take years with a sign or more digits.
    shaped = text.rlike(r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z")
    return F.when(shaped, F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)))


def status_code(text: Column) -> Column:
    """Status as a 32-bit integer, -1 when absent, malformed or too large."""
    return F.coalesce(parse_int32(text), F.lit(-1))


def response_size(text: Column) -> Column:
    """Size as a 64-bit integer, -1 when absent, '-', malformed or too large."""
    return F.coalesce(parse_int64(text), F.lit(-1).cast("bigint"))


def outcome_of(groups: Column) -> Column:
    """'no_match', 'bad_request' or 'ok' from ``log_groups``."""
    return (
        F.when(~groups_matched(groups), F.lit(OUTCOME_NO_MATCH))
        .when(~request_has_uri(group_at(groups, 5)), F.lit(OUTCOME_BAD_REQUEST))
        .otherwise(F.lit(OUTCOME_OK))
    )


def line_outcome(line: Column) -> Column:
    """'no_match', 'bad_request' or 'ok' for one raw line."""
    return outcome_of(log_groups(line))
