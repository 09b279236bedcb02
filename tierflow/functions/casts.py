"""Column-level casts and formats used between the landing and typed tables.

All of them are built-in expressions, so they stay inside whole-stage codegen,
never raise under ANSI mode, and do not depend on the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The landing timestamp text: padded fields, one space, no zone.
STRICT_DATETIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# strftime directives the rule suite may use, with their Java pattern letters
# and the exact text width of each padded field.
STRFTIME_TO_JAVA = {"%Y": ("yyyy", 4), "%m": ("MM", 2), "%d": ("dd", 2), "%H": ("HH", 2), "%M": ("mm", 2), "%S": ("ss", 2)}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strftime_to_pattern(fmt: str) -> tuple[str, str]:
    """Translate a strftime format to a (Java pattern, anchored regex) pair.

    Only the padded numeric directives are supported; anything else raises.
    """
    java, regex, i = [], ["^"], 0
    while i < len(fmt):
        if fmt[i] == "%":
            directive = fmt[i : i + 2]
            if directive not in STRFTIME_TO_JAVA:
                raise ValueError(f"unsupported strftime directive {directive!r} in {fmt!r}")
            letters, width = STRFTIME_TO_JAVA[directive]
            java.append(letters)
            regex.append(f"[0-9]{{{width}}}")
            i += 2
        else:
            ch = fmt[i]
            java.append(f"'{ch}'" if ch.isalpha() else ch)
            regex.append("\\" + ch if not ch.isalnum() and ch != " " else ch)
            i += 1
    regex.append("$")
    return "".join(java), "".join(regex)


def parse_utc_strict(c: Column | str, strftime_format: str = "%Y-%m-%d %H:%M:%S") -> Column:
    """Parse text as a UTC timestamp only when it has exactly the padded form of
    ``strftime_format`` and names a real calendar date-time; otherwise NULL."""
    pattern, regex = strftime_to_pattern(strftime_format)
    c = _col(c)
    # Appending an explicit offset makes the result independent of the session zone.
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(pattern + " XX"))
    return F.when(c.rlike(regex), parsed)


def cast_flag_lenient(c: Column | str) -> Column:
    """Text to boolean, trimming and ignoring case: true/t/yes/y/1 and
    false/f/no/n/0; anything else gives NULL, never an error."""
    return F.expr(f"try_cast({_sql_ref(c)} AS BOOLEAN)") if isinstance(c, str) else c.try_cast("boolean")


def cast_flag_strict(c: Column | str) -> Column:
    """Exactly ``True`` / ``False`` (as the landing files spell them); else NULL."""
    c = _col(c)
    return F.when(c == F.lit("True"), F.lit(True)).when(c == F.lit("False"), F.lit(False))


def _sql_ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def epoch_to_utc_text(c: Column | str, pattern: str = DATETIME_PATTERN) -> Column:
    """Epoch seconds (fraction dropped) as UTC date-time text; NULL stays NULL."""
    secs = F.floor(_col(c).cast("double")).cast("long")
    return utc_format(F.timestamp_seconds(secs), pattern)


_TEXT_PLACES = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}


def utc_format(ts: Column, pattern: str) -> Column:
    """Format an instant as text in UTC, whatever the session time zone. ``pattern`` may
    hold yyyy, MM, dd, HH, mm and ss; everything else stands for itself."""
    # A timestamp without zone has no hours that summer time skips or repeats.
    since_epoch = F.make_dt_interval(secs=(F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)"))
    text = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch).cast("string")
    pieces = re.split("(" + "|".join(_TEXT_PLACES) + ")", pattern)
    return F.concat(*(F.substring(text, *_TEXT_PLACES[p]) if p in _TEXT_PLACES else F.lit(p) for p in pieces if p))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in hours, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (floor)."""
    return F.floor((F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000)).cast("long")


def row_to_json(columns: Sequence[str]) -> Column:
    """The named columns as one JSON object; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))
