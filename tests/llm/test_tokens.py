"""BPE encoding and prefix token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from scrutin.llm import bpe, token_counts

tokenizers = pytest.importorskip("tokenizers")
# Made-up texts: contractions, odd white space, several scripts, special tokens.
PARTS = ["a", "he", "the", "'re", "'ll", "'s", "'", " ", "  ", "\n", "\t", "\xa0", "\x1c", "1", "½", "é", "漢", "😀", "!!", "<|endoftext|>", "<|", "aaaa", "==="]
TEXTS = ["".join(random.Random(i).choices(PARTS, k=i % 25)) for i in range(300)] + [None, "", "ab" * 30_000]


@pytest.fixture(scope="module")
def reference():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_equals_the_library_and_decodes_back(spark, reference):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").withColumn("decoded", F.lit("clash"))
    rows = {r.id: r for r in bpe.decode_ids(bpe.encode_texts(df)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert list(rows[i].ids) == reference.encode(text or "", add_special_tokens=False).ids
        assert rows[i].decoded == (text or "")


def test_counts_of_every_prefix(spark, reference):
    df = spark.createDataFrame(list(enumerate(TEXTS[:200])), "id int, text string")
    counted = token_counts.prefix_token_counts(df).withColumn("fits", token_counts.longest_prefix("token_counts", 5))
    for r in counted.collect():
        prefixes = [(r.text or "")[: i + 1] for i in range(len(r.text or ""))]
        want = [len(e.ids) for e in reference.encode_batch(prefixes, add_special_tokens=False)]
        assert list(r.token_counts) == want
        assert r.fits == max([i + 1 for i, n in enumerate(want) if n <= 5], default=0)


def test_no_rows(spark):
    df = spark.createDataFrame([], "id int, text string")
    assert bpe.decode_ids(bpe.encode_texts(df)).count() == token_counts.prefix_token_counts(df).count() == 0
