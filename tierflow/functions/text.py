"""Text cleaning applied to listing fields before they are landed.

Each step is a Column transform. All but entity decoding are built-in
expressions; entity decoding follows the HTML5 rules (named references with
and without ';', and the 0x80-0x9F numeric remapping), which the JVM has no
built-in for, so it runs as an Arrow-batched pandas UDF over the standard
library's decoder and only touches values that contain '&'.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted by strip_quotes: straight double and single quote, curly
# double quotes (left, right), curly single quotes (left, right), backslash.
QUOTE_CHARS = "\"'\u201c\u201d\u2018\u2019\\"

# normalize_punctuation maps EM DASH to '-', NO-BREAK SPACE to ' ', and
# deletes ZERO WIDTH SPACE (it has no counterpart in the replacement string).
PUNCTUATION_FROM = "\u2014\u00a0\u200b"
PUNCTUATION_TO = "- "

# Whitespace as str.split() sees it: Java's Unicode White_Space class plus the
# four information separators U+001C-U+001F. U+200B is not whitespace.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _make_html_unescape():
    import html

    def unescape(values: pd.Series) -> pd.Series:
        return values.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)

    return unescape


_html_unescape_udf = None


def html_unescape(c: Column | str) -> Column:
    """Decode HTML5 character references once (``&amp;amp;`` gives ``&amp;``)."""
    global _html_unescape_udf
    if _html_unescape_udf is None:
        _html_unescape_udf = F.pandas_udf(_make_html_unescape(), "string")
    c = _col(c)
    return F.when(c.contains("&"), _html_unescape_udf(c)).otherwise(c)


def strip_quotes(c: Column | str) -> Column:
    """Delete straight and curly quotes and backslashes."""
    return F.translate(_col(c), QUOTE_CHARS, "")


def normalize_punctuation(c: Column | str) -> Column:
    """Em dash to '-', no-break space to ' ', zero-width space deleted."""
    return F.translate(_col(c), PUNCTUATION_FROM, PUNCTUATION_TO)


def line_breaks_to_spaces(c: Column | str) -> Column:
    return F.translate(_col(c), "\r\n", "  ")


def collapse_whitespace(c: Column | str) -> Column:
    """CR and LF to spaces, every whitespace run to one space, ends trimmed."""
    collapsed = F.regexp_replace(line_breaks_to_spaces(c), WHITESPACE_RUN, " ")
    return F.trim(collapsed)


def clean_text(c: Column | str) -> Column:
    """Full landing clean-up: entities decoded once, line breaks to spaces,
    quotes dropped, punctuation normalised, whitespace collapsed and trimmed.
    NULL gives the empty string."""
    decoded = html_unescape(F.coalesce(_col(c), F.lit("")))
    return collapse_whitespace(normalize_punctuation(strip_quotes(line_breaks_to_spaces(decoded))))
