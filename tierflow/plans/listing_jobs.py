"""Jobs over fetched listing pages: flattening, the text-cleaning steps one by
one, creation-time formatting, and the cleaned snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.casts import epoch_to_utc_text
from tierflow.functions.text import clean_text, collapse_whitespace, html_unescape, normalize_punctuation, strip_quotes
from tierflow.sources.listing import (
    flatten_listings,
    listing_children,
    listing_text_values,
    listings_to_snapshot_rows,
    page_status_counts,
)
from tierflow.sources.tables import read_table


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_pages")


def listing_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post of every usable listing page, with landing field names."""
    return flatten_listings(_pages(spark, base_dir))


def listing_page_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages used, and pages set aside as HTTP errors or unparsable bodies."""
    return page_status_counts(_pages(spark, base_dir))


def _text_step(spark: SparkSession, base_dir: str, step) -> DataFrame:
    values = listing_text_values(_pages(spark, base_dir))
    return values.select("page_id", "position", "field", step(F.col("value")).alias("value"))


def html_unescape_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing titles and bodies with HTML character references decoded once."""
    return _text_step(spark, base_dir, html_unescape)


def strip_quotes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing titles and bodies without quotes or backslashes."""
    return _text_step(spark, base_dir, strip_quotes)


def normalize_punctuation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing titles and bodies with em dashes and no-break spaces made ASCII."""
    return _text_step(spark, base_dir, normalize_punctuation)


def collapse_whitespace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing titles and bodies with whitespace runs collapsed and trimmed."""
    return _text_step(spark, base_dir, collapse_whitespace)


def clean_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing titles and bodies fully cleaned for landing."""
    return _text_step(spark, base_dir, clean_text)


def epoch_to_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed post's creation time as UTC text."""
    kids = listing_children(_pages(spark, base_dir))
    return kids.select("page_id", "position", epoch_to_utc_text(F.col("p.created_utc")).alias("created_utc"))


def listing_snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned snapshot rows of every usable listing page."""
    return listings_to_snapshot_rows(_pages(spark, base_dir))
