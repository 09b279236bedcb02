"""SentencePiece BPE encoding and decoding with a public model file.

A text's encoding is what is left after merging its characters, best piece first. It can
be found without merging the text: pieces in a row are the encoding if and only if
every two neighbours stay as they are when their characters are merged together. So
an Aho-Corasick automaton gives the longest piece at each position, and pieces are put
down from left to right; where none fits the one before, that one is taken back for a
shorter one. A prefix has only one encoding, so a position that failed once fails
always, and a bitfield of such positions keeps the search linear.

No piece holds two characters that aren't neighbours in some piece, so words (and parts of
words) between other neighbours are encoded on their own and remembered.
"""

from __future__ import annotations

import codecs
import os
from array import array
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from tierflow.llm.text_pass import with_text_results
from tierflow.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
REMEMBERED = 150_000  # words, parts and pairs that a Python worker remembers, each


def _one_by_one(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _one_by_one)


class _Memory(dict):
    """Answers of a function, worked out when missing; starts anew when it is full."""

    def __init__(self, answer) -> None:
        self.answer = answer

    def __missing__(self, key):
        found = self.answer(key)
        if len(self) >= REMEMBERED:
            self.clear()
        if not isinstance(key, str) or len(key) < 64:
            self[key] = found
        return found


class PieceModel:
    """The pieces of a BPE model with byte fallback, with their scores."""

    def __init__(self, pieces: list[str], scores: list[float], kinds: list[int], dummy_prefix: bool) -> None:
        self.pieces, self.scores, self.kinds, self.dummy_prefix = pieces, scores, kinds, dummy_prefix
        self.prepared = False

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """From a model file. Models that change texts before encoding them, or that have pieces
        set by their users, aren't supported."""
        model = model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normal = model.normalizer_spec
        kinds = [p.type for p in model.pieces]
        plain = not normal.precompiled_charsmap and not normal.remove_extra_whitespaces and normal.escape_whitespaces
        if model.trainer_spec.model_type != model_pb2.TrainerSpec.BPE or not plain or not {1, 2, 3, 6} >= set(kinds) or kinds.count(6) != 256:
            raise ValueError(f"{path} isn't a BPE model with byte fallback that takes texts as they are")
        return cls([p.piece for p in model.pieces], [p.score for p in model.pieces], kinds, normal.add_dummy_prefix)

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "scores": self.scores, "kinds": self.kinds, "dummy_prefix": self.dummy_prefix, "prepared": False}

    def prepare(self) -> PieceModel:
        """Build the lookups, once in each Python worker."""
        if self.prepared:
            return self
        kind = model_pb2.ModelProto.SentencePiece
        # Bytes have names like <0x0A>.
        byte_id = {int(p[1:-1], 16): i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == kind.BYTE}
        self.byte_ids = [byte_id[b] for b in range(256)]
        self.number = {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == kind.NORMAL}
        self.score = {p: self.scores[i] for p, i in self.number.items()}
        self.neighbours = {p[i : i + 2] for p in self.number for i in range(len(p) - 1)}
        # Characters that pieces are made of are tokens too, even if they are no pieces.
        self.tokens = list({**self.number, **dict.fromkeys("".join(self.number))})
        token = {t: i for i, t in enumerate(self.tokens)}
        self.sizes = list(map(len, self.tokens))
        self.shorter = [next((token[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in token), -1) for t in self.tokens]
        self.ids = [array("i", self._ids_of_token(t)).tobytes() for t in self.tokens]
        self.automaton = ahocorasick.Automaton()
        for t, i in token.items():
            self.automaton.add_word(t, i)
        self.automaton.make_automaton()
        self.bytes_of = [
            bytes([int(p[1:-1], 16)]) if k == kind.BYTE else p.replace(SPACE, " ").encode() if k == kind.NORMAL else b" \xe2\x81\x87 " if k == kind.UNKNOWN else b""
            for p, k in zip(self.pieces, self.kinds)
        ]
        self.begin, self.end = self.pieces.index("<s>"), self.pieces.index("</s>")
        self.fits = _Memory(self._fits)
        self.parts = _Memory(self._part)
        self.words = _Memory(self._word)
        self.prepared = True
        return self

    def _ids_of_token(self, token: str) -> list[int]:
        return [self.number[token]] if token in self.number else [self.byte_ids[b] for b in token.encode()]

    def merge(self, text: str) -> list[str]:
        """The pieces that are left after merging, found by merging: for short texts."""
        parts, score = list(text), self.score.get
        joined = [score(a + b) for a, b in zip(parts, parts[1:])]
        while True:
            best, at = None, -1
            for i, s in enumerate(joined):
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1])
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at])

    def _fits(self, pair: int) -> bool:
        """Whether two tokens, packed into one number, stay apart and whole. The first may be missing (-1)."""
        first, second = pair >> 32, self.tokens[pair & 0xFFFFFFFF]
        return len(self.merge(second)) == 1 if first < 0 else self.merge(self.tokens[first] + second) == [self.tokens[first], second]

    def backtrack(self, part: str) -> list[int]:
        """The tokens of a text all of whose characters are in pieces."""
        longest = [0] * len(part)
        sizes, shorter, fits = self.sizes, self.shorter, self.fits
        for end, token in self.automaton.iter(part):
            longest[end + 1 - sizes[token]] = token
        failed = bytearray((len(part) >> 3) + 1)
        found: list[int] = []
        at, last, token = 0, -1, longest[0]
        while True:
            while token >= 0:
                end = at + sizes[token]
                if not failed[end >> 3] >> (end & 7) & 1 and fits[last << 32 | token]:
                    break
                token = shorter[token]
            if token >= 0:
                found.append(token)
                if end == len(part):
                    return found
                at, last, token = end, token, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                token = found.pop()
                at -= sizes[token]
                last = found[-1] if found else -1

    def _part(self, part: str) -> bytes:
        if len(part) == 1:
            return array("i", self._ids_of_token(part)).tobytes()
        return b"".join(map(self.ids.__getitem__, self.backtrack(part)))

    def _word(self, word: str) -> bytes:
        """Ids (as bytes of 32-bit numbers) of a word and the spaces before it, of which the first is left out."""
        return self._text(SPACE + word.replace(" ", SPACE))

    def _text(self, text: str) -> bytes:
        neighbours, ids, start = self.neighbours, [], 0
        for i in range(1, len(text)):
            if text[i - 1 : i + 1] not in neighbours:
                ids.append(self.parts[text[start:i]])
                start = i
        ids.append(self.parts[text[start:]])
        return b"".join(ids)

    def encode(self, text: str | None, ends: bool = False) -> bytes:
        """Ids of a whole text as bytes of little-endian 32-bit numbers; NULL counts as empty.
        With ``ends``, the ids for the begin and the end of a text stand around them."""
        self.prepare()
        text = (text or "").replace(SPACE, " ")
        if not text:
            ids = b""
        elif not self.dummy_prefix:
            ids = self._text(text.replace(" ", SPACE))
        elif "  " in text or " " in (text[0], text[-1]):
            # Several spaces belong to the word behind them, or stand at the end.
            spaced, words = text.split(" "), []
            empty = 0
            for word in spaced:
                if word:
                    words.append(" " * empty + word)
                empty = 0 if word else empty + 1
            ids = b"".join(map(self.words.__getitem__, words)) + (self._text(SPACE * empty) if empty else b"")
        else:
            ids = b"".join(map(self.words.__getitem__, text.split(" ")))
        return array("i", [self.begin]).tobytes() + ids + array("i", [self.end]).tobytes() if ends else ids

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ids stand for. Bytes that aren't valid UTF-8 become U+FFFD, each."""
        self.prepare()
        parts = list(map(self.bytes_of.__getitem__, ids))
        first = next((i for i, part in enumerate(parts) if part), None)
        if first is not None and self.dummy_prefix and self.pieces[ids[first]][0] == SPACE:
            parts[first] = parts[first][1:]
        return b"".join(parts).decode(errors="replace-each-byte")


def encode_texts(docs: DataFrame, model: PieceModel, text_col: str = "text", ids: str = "ids", decoded: str = "decoded", ends: bool = True) -> DataFrame:
    """All rows and columns of ``docs`` with two new ones: ``ids``, the text's token ids as binary
    (little-endian 32-bit numbers, the form in which token files for training are kept), and ``decoded``,
    the text that they stand for.

    NULL and empty texts have no ids but those of begin and end, and an empty decoded text.
    Texts are encoded whole, however long. Repeated rows stay repeated, an empty table gives an
    empty result, and columns that have the names of the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def code(text: str | None) -> tuple[bytes, str]:
        packed = shared.value.encode(text, ends)
        return packed, shared.value.decode(memoryview(packed).cast("i"))

    return with_text_results(docs, text_col, {ids: ("binary", pa.binary()), decoded: ("string", pa.string())}, code)


def tokenized_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids (begin and end included) and of the text
    they decode to. The model is read from ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names."""
    model = PieceModel.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    coded = encode_texts(read_table(spark, tables, "documents").select("doc_id", "text"), model)
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
