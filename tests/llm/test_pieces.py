"""Encoding with public SentencePiece models equals the public library. All texts are made up."""

import hashlib
import os
import random

import pytest
import sentencepiece

from tierflow.llm import piece_bpe

ODD = ["", None, " ", "  a   b  ", "▁", "a▁▁b", "\na\n\n b", "漢字 Ünï 😀 ½ ٣", "<s> <0x0A> </s>", "x" * 30_000, "\x00\t\x1c", "é 　", " " * 40 + "y" + " " * 17]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], piece_bpe.MODEL_FILE)


@pytest.fixture(scope="module")
def reference(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_random_texts(path, reference):
    model, rng = piece_bpe.PieceModel.read(path), random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice("aeinrst thing  ,.▁1\né漢ß%#<>0x") for _ in range(rng.randint(1, 60)))
        ids = memoryview(model.encode(text)).cast("i").tolist()
        assert ids == reference.encode(text) and model.decode(ids) == reference.decode(ids)
    for _ in range(2000):  # ids that no text is encoded to, invalid bytes among them
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(32_000)]) for _ in range(rng.randint(0, 6))]
        assert model.decode(ids) == reference.decode(ids)


def test_a_full_memory_changes_nothing(path, reference, monkeypatch):
    monkeypatch.setattr(piece_bpe, "REMEMBERED", 3)
    model = piece_bpe.PieceModel.read(path)
    text = "several different words, some of them different, and several of them not"
    assert memoryview(model.encode(text)).cast("i").tolist() == reference.encode(text)


def test_columns_of_a_table(spark, path, reference):
    schema = "doc_id long, text string, ids string, `a.b` int"
    rows = [(i, t, "old", 1) for i, t in enumerate(ODD)] + [(0, ODD[0], "old", 1), (None, "x", None, None)]
    coded = piece_bpe.encode_texts(spark.createDataFrame(rows, schema), piece_bpe.PieceModel.read(path))
    assert coded.columns == ["doc_id", "text", "a.b", "ids", "decoded"]
    got = coded.collect()
    assert sorted(map(repr, ((r["doc_id"], r["text"], r["a.b"]) for r in got))) == sorted(repr((i, t, n)) for i, t, _, n in rows)
    for r in got:
        want = reference.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert memoryview(bytes(r["ids"])).cast("i").tolist() == want and r["decoded"] == reference.decode(want)
    assert piece_bpe.encode_texts(spark.createDataFrame([], schema), piece_bpe.PieceModel.read(path)).count() == 0


def test_digests_of_documents(spark, tmp_path, reference):
    spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in piece_bpe.tokenized_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        ids = reference.encode(text or "", add_bos=True, add_eos=True)
        packed = b"".join(n.to_bytes(4, "little") for n in ids)
        want = (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(reference.decode(ids).encode()).hexdigest())
        assert (got[i]["n_tokens"], got[i]["ids_sha256"], got[i]["decoded_sha256"]) == want
