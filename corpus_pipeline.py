"""The corpus pipeline: from raw documents to tokens for training.

Each stage takes (spark, docs, tables folder) and returns a DataFrame; ``run`` writes every result as
Parquet and reads it again as the next stage's documents. All stages but the last keep the
columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.byte_bpe import VOCABULARY_FILE, Vocabulary, encode_texts
from tierflow.llm.quality_classifier import chances, label_grades, learn_grades
from tierflow.llm.simhash_dedup import one_of_each_group
from tierflow.llm.source_mixing import mix_sources, tempered_shares
from tierflow.session import written
from tierflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are more likely good than not, by a classifier fitted on the labelled ones."""
    model = learn_grades(docs, label_grades(read_table(spark, tables, "labels")), n_grades=3)
    return docs.where(chances(F.col("text"), model)[1] >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: three-word shingles, three bits."""
    return one_of_each_group(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with ``mix_position``, their place in a mix that damps large sources."""
    return mix_sources(docs, tempered_shares(docs, "source"), position="mix_position", on_target="on_target").drop("on_target")


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, with its place in the mix: files are read in any order."""
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    tokens = encode_texts(docs.select("mix_position", "doc_id", "source", "text"), vocabulary).drop("text")
    return tokens.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [("quality", keep_good), ("near_copies", drop_near_copies), ("mix", mix), ("tokens", tokenize)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name)
    return docs
