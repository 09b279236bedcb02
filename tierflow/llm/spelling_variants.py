"""Spelling variants: words that differ by one letter, each led to its usual spelling.

Each word is marked with a terminator and rotated, as in a permuterm index. The rotation that
ends in a given letter starts with the rest of the word, so words that differ only in that letter share this
prefix; a word that lacks the letter is, rotated likewise, the prefix itself. All rotations
are sorted by their prefixes, and one scan over the sorted rows finds the neighbours in each
range of equal prefixes. A range holds at most one word for each letter of the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.text_pass import pass_small_batches
from tierflow.session import written

LETTERS = "a-zA-ZÀ-ÿ"
TERMINATOR = "$"
COUNTED_TOGETHER = 200_000  # distinct words that a task counts before it passes them on


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 5) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all texts. Words are runs of letters (Latin-1) with A to Z
    in lower case; shorter ones than ``min_letters`` are left out. NULL and empty texts have none."""
    pattern = f"[{LETTERS}]{{{min_letters},}}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(pattern).findall, Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Bytes have no lower case but for A to Z.
                counts.update(find((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_TOGETHER:
                    yield counted()
                    counts.clear()
        yield counted()

    pass_small_batches(docs.sparkSession)
    return docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """Each word once for every letter, with the rest of the rotation that ends in it (``prefix``), and once for every
    place where a letter could be added, with that rotation. ``joins`` tells which rows meet a word that lacks
    the letter: of equal letters in a row only the first, as leaving out any of them gives the same word."""

    def rotation(end, start):
        return F.concat(F.substr("word", start), F.lit(TERMINATOR), F.left("word", end))

    length = F.length("word")
    letter = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.struct(
            rotation(i - 1, i + 1).alias("prefix"), F.lit(False).alias("whole"),
            ((i == 1) | (F.substr("word", i, F.lit(1)) != F.substr("word", F.greatest(i - 1, F.lit(1)), F.lit(1)))).alias("joins"),
        ),
    )
    place = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(rotation(i, i + 1).alias("prefix"), F.lit(True).alias("whole"), F.lit(True).alias("joins")))
    return words.select("word", "n", F.explode(F.concat(letter, place)).alias("r")).select("r.prefix", "word", "n", "r.whole", "r.joins")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by prefix, then most frequent word first: for each word its number of neighbours in the
    range of equal prefixes and the most frequent of them."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        rows = rows.combine_chunks()
        prefix = rows["prefix"]
        # The last range may go on in the next batch.
        last = len(prefix) - 1
        while last and prefix[last - 1].as_py() == prefix[-1].as_py():
            last -= 1
        held = rows.slice(last)
        yield from _neighbours(rows.slice(0, last))
    if held is not None:
        yield from _neighbours(held)


def _neighbours(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    if len(rows) < 2:
        return
    prefix = rows["prefix"].combine_chunks()
    starts = np.concatenate([[True], pc.not_equal(prefix[1:], prefix[:-1]).to_numpy(zero_copy_only=False)])
    of = np.cumsum(starts) - 1
    sizes = np.bincount(of)
    shared = sizes[of] > 1
    if not shared.any():
        return
    whole, joins = (rows[c].to_numpy() for c in ("whole", "joins"))
    first = np.flatnonzero(starts)[of]
    wholes = np.bincount(of, whole)[of]
    joining = np.bincount(of, joins & ~whole)[of]
    near = np.where(whole, joining, sizes[of] - wholes - 1 + wholes * joins).astype(np.int64)
    best = np.where(np.arange(len(of)) == first, first + 1, first)[shared]
    word, n = rows["word"].combine_chunks(), rows["n"].combine_chunks()
    yield pa.RecordBatch.from_arrays([word.filter(pa.array(shared)), pa.array(near[shared]), word.take(pa.array(best)), n.take(pa.array(best))], names=["word", "near", "best", "best_n"])


def spelling_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """Each word with its usual spelling among the words that differ from it by one letter.

    ``words`` has ``word`` and ``n``, each word once; further columns are ignored, as are NULL words and words
    that hold the terminator ``$``. Two words are near if one inserted, deleted or replaced character
    makes them equal. Returns ``word``, ``form``: the near word with the largest ``n`` (of equal ones the
    first in code-point order) if it is at least ``times`` as frequent, else NULL; ``root``: the last word on
    the way from form to form, or the word itself; ``n``, ``n_near``: the number of near words, and
    ``form_n``: how frequent the form is. An empty table gives an empty result.
    """
    if times <= 1:
        raise ValueError("times must be more than 1, so that forms lead to an end")
    words = written(words.select("word", F.col("n").cast("long").alias("n")).where(~F.contains("word", F.lit(TERMINATOR))), "words")
    ordered = _rotations(words).repartition("prefix").sortWithinPartitions("prefix", F.desc("n"), "word")
    found = ordered.mapInArrow(_scan, "word string, near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word"))).alias("best")
    near = found.groupBy("word").agg(F.sum("near").alias("n_near"), best)
    form_n = -F.col("best.less")
    frequent = form_n >= F.col("n") * times
    forms = written(
        words.join(near, "word", "left").select(
            "word", F.when(frequent, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, form_n).alias("form_n")
        ),
        "forms",
    )
    # Each round doubles the steps taken; as frequency grows with every step, few rounds are needed.
    ways = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = written(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return forms.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
