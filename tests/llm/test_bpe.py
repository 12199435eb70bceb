"""Encoding and decoding, checked against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from civiclake.llm.bpe import VOCABULARY, encode_documents, encoded_corpus, load_vocabulary
from civiclake.sources.tables import read_source


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def bpe():
    return load_vocabulary()


#: Made up for the test: contractions, digits, marks, scripts, controls and the vocabulary's own special strings.
TEXTS = [
    "", " ", "Hello, World!", "It's we've I'LL don't 'tis rock'n'roll ''s", "1234 5,678.90 x2y", "aaaaaaaaaaaaaaaaaaaaaaaa aaa aaaa", "naïve café NAÏVE Ǆ ŉ İstanbul ß ẞ",
    "ΟΔΥΣΣΕΥΣ Σ ΑΣ", "日本語 の テキスト 한국어 עברית العربية हिन्दी", "é ö 가", "a b c　d​e﻿", "x\x1cy\x1fz\x00w\x85v",
    "<|endoftext|>", "a<|startoftext|>b <|endoftext|><|endoftext|> <|ENDOFTEXT|>", "<|other|> <| |>", "👩‍👩‍👧 🎉🎉", "...!!! --- ___ $$$ a_b-c/d", "½ ² ٣ Ⅷ", "\r\n\t mixed \v\f spaces    ",
]


def test_equals_the_library(library, bpe):
    rng = random.Random(1)
    letters = "aAbeé's.,1 9\n<|>ΣσİıẞŒ日ก́‍\U0001f600\x1c"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)] + ["word " * 20_000, "q" * 5_000]
    for text, ids, other in zip(texts, bpe.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == other.ids, text[:80]
        assert bpe.decode(ids) == library.decode(other.ids, skip_special_tokens=False), text[:80]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sample_corpus(spark, library, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = read_source(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = set()
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        expected.add((row["doc_id"], len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert set(map(tuple, encoded_corpus(spark, data_dir).collect())) == expected


def test_null_text_repeated_rows_and_clashing_columns(spark, bpe, library):
    docs = spark.createDataFrame([(1, "two words", 7), (1, "two words", 7), (None, None, None)], "doc_id long, text string, token_ids int")
    found = encode_documents(docs, bpe)
    assert found.columns == ["doc_id", "token_ids"]
    ids = library.encode("two words", add_special_tokens=False).ids
    assert sorted(map(tuple, found.collect()), key=str) == [(1, ids), (1, ids), (None, [])]
    assert encode_documents(docs.limit(0), bpe).collect() == []
