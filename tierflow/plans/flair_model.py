"""Suggest a flair for current posts that have none, from the titles of posts
that have one: a multinomial naive Bayes over title tokens, trained and
applied with joins and aggregates.

For a post with tokens t1..tn and a flair f seen with T_f tokens over a
vocabulary of V tokens, the log score is

    log P(f) + sum_i log((c(ti, f) + 1) / (T_f + V))
  = log P(f) - n log(T_f + V) + sum over tokens seen with f of log(c(ti, f) + 1)

The last sum needs only the (post, flair) pairs that share a token, formed by
joining the post's tokens to the (token, flair) counts. A flair that shares none
has the first two terms alone, and can still win if it has few tokens. The best of
those depends only on n, so it is found once for each title length and competes with
the post's flairs that share a token.

The model is only used when it beats suggesting the most common flair on
held-out flaired posts; titles that carry no signal fall back to that rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.merge import current_from_changes
from tierflow.schemas import CHANGE_COLUMNS, KEY
from tierflow.session import checkpoint_root
from tierflow.sources.tables import read_table

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def title_tokens(posts: DataFrame) -> DataFrame:
    """Distinct lower-case word tokens of each post's title: (post_id, token)."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col("title"), F.lit(""))), TOKEN_SPLIT))
    return posts.select(KEY, F.explode(words).alias("token")).where(F.col("token") != F.lit(""))


def train(flaired: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(token counts per flair, one row per flair with its constants), both
    checkpointed: scoring reads them several times."""
    checkpoint_root(flaired.sparkSession)
    toks = title_tokens(flaired).join(flaired.select(KEY, "flair"), KEY)
    counts = toks.groupBy("token", "flair").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
    vocab = counts.select("token").distinct().count()
    docs = flaired.groupBy("flair").agg(F.count(F.lit(1)).alias("docs"))
    total_docs = flaired.count()
    tokens_per_flair = counts.groupBy("flair").agg(F.sum("c").alias("tokens"))
    flairs = docs.join(tokens_per_flair, "flair", "left").select(
        "flair",
        (F.log(F.col("docs")) - F.log(F.lit(float(total_docs)))).alias("log_prior"),
        F.log(F.coalesce(F.col("tokens"), F.lit(0)) + F.lit(float(vocab))).alias("log_denominator"),
    )
    return counts, flairs.checkpoint(eager=True)


def suggest(unflaired: DataFrame, counts: DataFrame, flairs: DataFrame) -> DataFrame:
    """Best flair per post: ``post_id, title, suggested_flair, score, evidence_tokens``."""
    toks = title_tokens(unflaired)
    lengths = toks.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    evidence = toks.join(counts, "token").groupBy(KEY, "flair").agg(
        F.sum(F.log(F.col("c") + F.lit(1.0))).alias("bonus"), F.count(F.lit(1)).alias("evidence_tokens")
    )
    scored = evidence.join(lengths, KEY).join(flairs, "flair").select(
        KEY, "flair", "evidence_tokens",
        (F.col("log_prior") - F.col("n") * F.col("log_denominator") + F.col("bonus")).alias("score"),
    )
    longest = lengths.agg(F.max("n")).first()[0] or 0
    constants = flairs.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(longest)))).groupBy("n").agg(
        F.max(F.struct((F.col("log_prior") - F.col("n") * F.col("log_denominator")).alias("score"), "flair", F.lit(0).cast("long").alias("evidence_tokens"))).alias("b")
    )
    posts = unflaired.select(KEY).join(lengths, KEY, "left").na.fill(0, ["n"])
    with_evidence = scored.select(KEY, F.struct("score", "flair", "evidence_tokens").alias("b"))
    best = with_evidence.unionByName(posts.join(constants, "n").select(KEY, "b")).groupBy(KEY).agg(F.max("b").alias("b")).select(
        KEY, F.col("b.flair").alias("suggested_flair"), F.col("b.score").alias("score"), F.col("b.evidence_tokens").alias("evidence_tokens")
    )
    return unflaired.select(KEY, "title").join(best, KEY)


def holdout_split(flaired: DataFrame, share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) posts, split by a hash of the post id."""
    held = (F.abs(F.xxhash64(KEY)) % F.lit(1000)) < F.lit(int(share * 1000))
    return flaired.where(~held), flaired.where(held)


def most_common_flair(flaired: DataFrame) -> tuple[str | None, float]:
    """The most frequent flair (ties to the smallest) and its log share."""
    top = flaired.groupBy("flair").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "flair").first()
    if top is None:
        return None, 0.0
    import math

    return top["flair"], math.log(top["n"] / max(flaired.count(), 1))


def holdout_accuracy(flaired: DataFrame, share: float = 0.2) -> tuple[float, float]:
    """Held-out accuracy of the title model and of the most-common-flair rule."""
    training, held = holdout_split(flaired, share)
    top, _ = most_common_flair(training)
    row = held.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("flair") == F.lit(top)).alias("top_hits")).first()
    n = row["n"]
    if n == 0:
        return 0.0, 0.0
    counts, flairs = train(training)
    predicted = suggest(held.drop("flair"), counts, flairs).join(held.select(KEY, F.col("flair").alias("_truth")), KEY)
    title_hits = predicted.agg(F.count_if(F.col("suggested_flair") == F.col("_truth"))).first()[0]
    return title_hits / n, row["top_hits"] / n


def suggest_flairs(current: DataFrame, share: float = 0.2) -> DataFrame:
    """Suggestions for the posts of ``current`` without a flair, from the ones
    with a flair: the title model when it beats the most-common-flair rule on
    held-out posts, else that rule. ``model`` says which one answered."""
    flaired = current.where(F.col("flair").isNotNull())
    unflaired = current.where(F.col("flair").isNull())
    title_acc, top_acc = holdout_accuracy(flaired, share)
    if title_acc > top_acc:
        counts, flairs = train(flaired)
        return suggest(unflaired, counts, flairs).withColumn("model", F.lit("title_tokens"))
    top, log_share = most_common_flair(flaired)
    return unflaired.select(
        KEY, "title", F.lit(top).cast("string").alias("suggested_flair"), F.lit(log_share).alias("score"),
        F.lit(0).cast("long").alias("evidence_tokens"), F.lit("most_common").alias("model"),
    )


def flair_from_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flair suggestions for current posts without a flair."""
    checkpoint_root(spark)
    # Training, validation and scoring all read the current posts: materialise them once.
    current = current_from_changes(read_table(spark, base_dir, "state_changes").select(*CHANGE_COLUMNS)).where(F.col(KEY).isNotNull())
    current = current.select(KEY, "title", "flair").checkpoint(eager=True)
    return suggest_flairs(current)
