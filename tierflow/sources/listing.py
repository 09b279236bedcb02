"""Listing documents to landing rows.

A listing page body is JSON ``{"data": {"children": [{"data": {...post...}}]}}``.
Flattening parses it with a declared schema (no inference), explodes the
children with their position, and renames the fields to the landing names.
Pages that are not HTTP 200 or do not parse are set aside, not failed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.casts import epoch_to_utc_text
from tierflow.functions.text import clean_text

POST_FIELDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("link_flair_text", T.StringType()),
    T.StructField("is_video", T.BooleanType()),
    T.StructField("is_self", T.BooleanType()),
    T.StructField("domain", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("selftext", T.StringType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("children", T.ArrayType(T.StructType([
            T.StructField("kind", T.StringType()),
            T.StructField("data", POST_FIELDS),
        ]))),
    ])),
])

OK, HTTP_ERROR, UNPARSABLE = "ok", "http_error", "unparsable"

# Fields whose missing value becomes '' rather than NULL (the ones cleaned).
TEXT_FIELDS = ("title", "author", "selftext")


def parse_listings(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_listing`` (parsed body, NULL unless HTTP 200) and ``page_status``."""
    parsed = F.from_json(F.col(body), LISTING_SCHEMA, {"mode": "PERMISSIVE"})
    ok = F.col("http_status") == F.lit(200)
    return pages.withColumn("_listing", F.when(ok, parsed)).withColumn(
        "page_status",
        F.when(~ok | F.col("http_status").isNull(), F.lit(HTTP_ERROR))
        .when(F.col("_listing.data.children").isNull(), F.lit(UNPARSABLE))
        .otherwise(F.lit(OK)),
    )


def page_status_counts(pages: DataFrame) -> DataFrame:
    """How many pages were usable and how many were set aside, and why."""
    return parse_listings(pages).groupBy("page_status").agg(F.count(F.lit(1)).alias("pages"))


def listing_children(pages: DataFrame) -> DataFrame:
    """One row per child of each usable page: ``page_id``, ``position`` (0-based),
    ``fetched_at`` and the raw post struct ``p``."""
    usable = parse_listings(pages).where(F.col("page_status") == F.lit(OK))
    return usable.select(
        "page_id",
        "fetched_at",
        F.posexplode("_listing.data.children").alias("position", "_child"),
    ).select("page_id", F.col("position").cast("int").alias("position"), "fetched_at", F.col("_child.data").alias("p"))


def flatten_listings(pages: DataFrame) -> DataFrame:
    """One row per post with the landing field names; text returned raw."""
    kids = listing_children(pages)
    text = {f: F.coalesce(F.col(f"p.{f}"), F.lit("")) for f in TEXT_FIELDS}
    return kids.select(
        "page_id",
        "position",
        F.col("p.id").alias("post_id"),
        text["title"].alias("title"),
        text["author"].alias("author"),
        F.col("p.score").alias("score"),
        F.col("p.upvote_ratio").alias("upvote_ratio"),
        F.col("p.num_comments").alias("comments"),
        F.col("p.link_flair_text").alias("flair"),
        F.col("p.is_video").alias("is_video"),
        F.col("p.is_self").alias("is_self"),
        F.col("p.domain").alias("domain"),
        F.col("p.url").alias("url"),
        F.col("p.created_utc").alias("created_utc"),
        text["selftext"].alias("selftext"),
        "fetched_at",
    )


def listing_text_values(pages: DataFrame) -> DataFrame:
    """The title and selftext of every child as ``(page_id, position, field, value)``,
    missing values NULL: the input of the text-cleaning steps."""
    kids = listing_children(pages)
    return kids.select(
        "page_id",
        "position",
        F.explode(F.array(
            F.struct(F.lit("title").alias("field"), F.col("p.title").alias("value")),
            F.struct(F.lit("selftext").alias("field"), F.col("p.selftext").alias("value")),
        )).alias("fv"),
    ).select("page_id", "position", "fv.field", "fv.value")


def flag_text(c) -> F.Column:
    """Boolean flag spelled as the snapshot files spell it: ``True``/``False``."""
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def listings_to_snapshot_rows(pages: DataFrame) -> DataFrame:
    """Cleaned landing rows, one per child, with ``extracted_time = fetched_at``."""
    flat = flatten_listings(pages)
    return flat.select(
        "page_id",
        "position",
        "post_id",
        clean_text("title").alias("title"),
        clean_text("author").alias("author"),
        "score",
        "upvote_ratio",
        "comments",
        "flair",
        flag_text(F.col("is_video")).alias("is_video"),
        flag_text(F.col("is_self")).alias("is_self"),
        "domain",
        "url",
        epoch_to_utc_text("created_utc").alias("created_utc"),
        clean_text("selftext").alias("selftext"),
        F.col("fetched_at").alias("extracted_time"),
    )
