"""Column expressions for Common Log Format access-log lines.

A raw event carries its log line as bytes. Decoding, matching and field
extraction are all built-in Spark expressions, so they run inside whole-stage
codegen on the executors and work the same on bounded and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes spelled out so the grammar does not depend on flags:
# \s is the ASCII whitespace set (space, tab, LF, VT, FF, CR) and \S the rest.
_S = r"[^ \t\n\x0B\f\r]"
_WS = r"[ \t\n\x0B\f\r]"

# The access-log grammar: ip, client, user, [date], "method request protocol",
# three-digit code and size, single spaces between fields, anchored at the
# start of the line; anything after the size is ignored.
LOG_PATTERN = (
    rf"^({_S}+) ({_S}+) ({_S}+) \[([A-Za-z0-9_:/]+{_WS}[+\-][0-9]{{4}})\] "
    rf'"({_S}+) ({_S}+) ({_S}+)" ([0-9]{{3}}) ({_S}+)'
)

# Parsed field names, in log order.
LOG_FIELDS = (
    "ip",
    "client",
    "user",
    "date",
    "method",
    "request",
    "protocol",
    "resp_code",
    "size",
)

# Keys the log pairs and JSON records use for the nine fields, in the same order.
PAIR_KEYS = (
    "IP",
    "client",
    "user",
    "date",
    "method",
    "request",
    "protocol",
    "respCode",
    "size",
)

# One regex evaluation per line: a successful match is rewritten into the
# eight whitespace-free fields joined by single spaces, followed by the date
# (the only field that holds a whitespace character). A failed match leaves
# every group empty, so the packed text starts with a space. \A stops Java's
# replaceAll from matching a second, empty time at the end of the line.
_PACK_PATTERN = "(?s)\\A(?:" + LOG_PATTERN[1:] + ")?.*"
_PACK_REPLACEMENT = "$1 $2 $3 $5 $6 $7 $8 $9 $4"
# Position of each field inside the packed array.
_PACKED_INDEX = {
    "ip": 0,
    "client": 1,
    "user": 2,
    "method": 3,
    "request": 4,
    "protocol": 5,
    "resp_code": 6,
    "size": 7,
    "date": 8,
}


def decode_body(body: Column) -> Column:
    """UTF-8 text of a binary body; each maximal invalid byte sequence becomes U+FFFD.

    ``make_valid_utf8`` never throws, unlike ``decode`` under ANSI mode, and a null
    body stays null.
    """
    return F.make_valid_utf8(body.cast("string"))


def packed_fields(line: Column) -> Column:
    """Array of the nine fields in packed order, or an array whose first item is
    empty when the line does not parse (null for a null line)."""
    packed = F.regexp_replace(line, F.lit(_PACK_PATTERN), F.lit(_PACK_REPLACEMENT))
    return F.split(packed, " ", 9)


def parses(packed: Column) -> Column:
    """True when the packed array comes from a matching line, false otherwise
    (never null)."""
    return F.coalesce(packed.getItem(0) != F.lit(""), F.lit(False))


def field_from_packed(packed: Column, name: str) -> Column:
    return packed.getItem(_PACKED_INDEX[name])


def matches_log(line: Column) -> Column:
    """Null-safe match test: a null line never parses."""
    return F.coalesce(line.rlike(LOG_PATTERN), F.lit(False))


def user_agent(line: Column) -> Column:
    """The user agent of a line in combined format, where a quoted referrer and a quoted
    agent follow the size; null if the line doesn't go on like that."""
    combined = LOG_PATTERN + ' "[^"]*" "([^"]*)"'
    return F.when(line.rlike(combined), F.regexp_extract(line, combined, 10))
