"""Time expressions: HTTP dates, snapshot time, hours and local time.

All are built-in Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_analytics import config

# An HTTP date as sent in a Last-Modified header: "Tue, 14 Jul 2026 00:03:11 GMT".
# The weekday must be one of the seven; the date and time are parsed.
HTTP_DATE_PATTERN = r"(?i)^(?:mon|tue|wed|thu|fri|sat|sun), (\d{1,2} [a-z]{3} \d{4} \d{2}:\d{2}:\d{2}) (GMT|UTC)$"

HEADER_OK = "ok"
HEADER_ABSENT = "absent"
HEADER_EMPTY = "empty"
HEADER_MALFORMED = "malformed"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_http_date(header) -> Column:
    """The instant an HTTP date names, as UTC; NULL when it is not one."""
    body = F.regexp_extract(_col(header), HTTP_DATE_PATTERN, 1)
    # Month names are matched case-insensitively; the parser wants "Jul".
    words = F.split(body, " ")
    normal = F.concat_ws(
        " ",
        words.getItem(0),
        F.initcap(words.getItem(1)),
        words.getItem(2),
        words.getItem(3),
    )
    parsed = F.try_to_timestamp(F.concat(normal, F.lit(" +0000")), F.lit("d MMM yyyy HH:mm:ss Z"))
    return F.when(body != "", parsed)


def header_status(header) -> Column:
    """'absent', 'empty', 'ok' or 'malformed' for a Last-Modified value."""
    h = _col(header)
    return (
        F.when(h.isNull(), F.lit(HEADER_ABSENT))
        .when(h == "", F.lit(HEADER_EMPTY))
        .when(parse_http_date(h).isNotNull(), F.lit(HEADER_OK))
        .otherwise(F.lit(HEADER_MALFORMED))
    )


def snapshot_time(header, fetched_at) -> Column:
    """Snapshot time of a poll document.

    The header names the market's as-of time. Without one (NULL or empty),
    the poll time stands in, which is stored with the document so that a
    re-read gives the same key. A malformed header gives NULL.
    """
    h = _col(header)
    return F.when(h.isNull() | (h == ""), _col(fetched_at)).otherwise(parse_http_date(h))


def hour_of(ts) -> Column:
    """Truncate to the hour (UTC in a UTC session)."""
    return F.date_trunc("hour", _col(ts))


def local_wall_clock(ts, zone: str = config.LOCAL_FIXED_OFFSET) -> Column:
    """Wall-clock time of an instant in ``zone``, without zone.

    ``zone`` is a fixed offset such as "-07:00" or a region such as
    "America/Los_Angeles", whose daylight saving is then applied.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def iso_utc(ts) -> Column:
    """ISO 8601 text of an instant with an explicit +00:00 offset."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def whole_seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (truncated toward zero)."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (micros / F.lit(1_000_000)).cast("long")
