"""Piece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from scrutin.llm import sentence_pieces

sentencepiece = pytest.importorskip("sentencepiece")
# Made-up texts: runs of spaces, marks, control strings, characters without a piece.
PARTS = ["a", "he", "the", "'re", " ", "  ", "\n", "\t", "\xa0", "\x00", "1", "½", "é", "漢", "😀", "</s>", "<0x41>", "▁", "aaaa", "    "]
TEXTS = ["".join(random.Random(i).choices(PARTS, k=i % 40)) for i in range(400)] + [None, "", " " * 500, "ab" * 20_000, "x " * 9_000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_and_decoding_equal_the_library(spark, path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").withColumn("decoded", F.lit("clash"))
    rows = {r.id: r for r in sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(df)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = library.encode(text or "", add_eos=True)
        assert list(rows[i].ids) == want
        assert rows[i].decoded == library.decode(want)


def test_any_ids_decode_as_in_the_library(spark, path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(1)
    # Half of the ids are single bytes, which mostly form no character.
    rows = [[draw.choice([draw.randrange(3, 259), draw.randrange(259, 32000)]) for _ in range(i % 9)] for i in range(300)]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)] + [(-1, None)], "id int, ids array<int>")
    decoded = {r.id: r.decoded for r in sentence_pieces.decode_pieces(df).collect()}
    assert decoded.pop(-1) == ""
    assert decoded == {i: library.decode(r) for i, r in enumerate(rows)}


def test_long_and_short_chunks_segment_alike(path):
    own = sentence_pieces.Segmenter(sentence_pieces.read_pieces(path))
    for chunk in [" therefore", "   x", "aaaaaaaa", "ababab", "=======", " "]:
        assert own._merge_short(chunk) == own._merge_long(chunk)


def test_no_rows_and_no_end_id(spark):
    df = spark.createDataFrame([], "id int, text string")
    assert sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(df)).count() == 0
    one = spark.createDataFrame([("",)], "text string")
    assert list(sentence_pieces.encode_pieces(one, end=False).first().ids) == []
