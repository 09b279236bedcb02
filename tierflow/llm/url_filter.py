"""URL filter: block or allow web addresses by a list of host and path rules.

Each URL is turned into the few canonical entries that could list it. A blocked Bloom
filter of the listed entries drops nearly all of those that are not listed: an
entry's bits all lie in one 64-bit block, so one look-up decides. What
passes meets the list itself in an exact join, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.session import written
from tierflow.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_BLOCKS = 1 << 20  # bounds the filter to 1M rows of 16 bytes, whatever the length of the list
BITS_PER_ENTRY = 5

# Host and path, then what happens to a URL on that host or a subdomain whose path starts so.
PAGE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(entry: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(blocks))


def _bits(entry: str) -> Column:
    """A 64-bit block with this entry's bits set."""
    spread = F.xxhash64(F.lit("bits"), entry)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(BITS_PER_ENTRY)]
    joined = bits[0]
    for bit in bits[1:]:
        joined = joined.bitwiseOR(bit)
    return joined


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """The verdict on every URL of ``pages``.

    ``rules`` has ``rule`` (host, then a path beginning with a slash) and ``verdict``.
    A rule fits its host and all subdomains if the URL's path starts with the rule's
    path. The longest fitting rule decides; of equally long ones the last in
    alphabetical order. A rule listed twice counts with its last verdict in that order;
    rules that are NULL or have no slash fit nothing.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` (NULL if none
    fits) and ``verdict`` (then ``otherwise``). URLs that are NULL or have no
    ``://`` have an empty host and path and fit no rule. Repeated rows stay repeated; other
    columns are ignored.
    """
    listed = written(
        rules.where(F.col("rule").contains("/")).groupBy("rule").agg(F.max("verdict").alias("verdict")), "url-rules"
    )
    host, path = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    labels = F.size(F.split(host, r"\."))
    # Which numbers of host labels and lengths of paths occur: bounded by the longest rule, not by their count.
    shapes = [(r["labels"], r["length"]) for r in listed.select(labels.alias("labels"), F.length(path).alias("length")).distinct().collect()]
    blocks = min(MAX_BLOCKS, max(64, listed.count()))
    bloom = listed.select(_block("rule", blocks).alias("block"), _bits("rule").alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))

    found = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    own_labels = F.size(F.split("host", r"\."))
    entries = [
        F.when((own_labels >= n) & (F.length("path") >= length), F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, length)))
        for n, length in shapes
    ]
    candidates = found.select("host", "path").distinct().withColumn("rule", F.explode(F.array_compact(F.array(F.lit(None).cast("string"), *entries))))
    possible = candidates.withColumn("block", _block("rule", blocks)).join(F.broadcast(bloom), "block").where(F.col("bits").bitwiseAND(_bits("rule")) == _bits("rule"))
    hits = possible.select("host", "path", "rule").join(listed, "rule")
    best = hits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    judged = found.join(written(best, "url-verdicts"), ["host", "path"], "left")
    return judged.select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's address with the rule that fits it and the verdict; unlisted pages are allowed."""
    return judge_urls(read_table(spark, tables, "pages"), spark.createDataFrame(PAGE_RULES, "rule string, verdict string"))
