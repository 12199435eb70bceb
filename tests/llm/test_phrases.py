"""Phrase mining, checked against plain counting of every phrase."""

import random
import re
from collections import Counter

import pytest

from civiclake.llm import phrases
from civiclake.llm.phrases import corpus_phrases, mine_phrases
from civiclake.sources.tables import read_source

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_phrases(rows: list[tuple[str | None, str | None]], least: int = 10, first: int = 2000) -> list[tuple]:
    """The result by counting the phrases of one, two and three words one by one."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(str.maketrans(UPPER, LOWER))):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    often = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    found = []
    for (lang, words), a in often.items():
        if len(words) == 2 and any(100 * b >= 50 * a for (other, long), b in often.items() if other == lang and words in (long[:2], long[1:]) and len(long) == 3):
            continue
        cuts = [(a * a * 1_000_000 // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= first:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def mined(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 500)
    rng = random.Random(3)
    words = ["a", "B", "b", "été", "x y", "K", "\x00", "-", "c"]
    gaps = [" ", " ", " ", "\t", "  ", ". ", "\n", "\x0b", ","]
    rows = [(rng.choice(["en", "de", None]), "".join(w + rng.choice(gaps) for w in rng.choices(words, range(9, 0, -1), k=rng.randint(0, 60)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), ("fr", " \n "), ("en", "a b " * 3000)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    assert mined(mine_phrases(docs)) == plain_phrases(rows)
    assert mined(mine_phrases(docs, least=40, first=7)) == plain_phrases(rows, 40, 7)


def test_counts_beyond_64_bit_products(spark, monkeypatch):
    n = 4_000_000_000
    counts = spark.createDataFrame([("en", 0, None, 3 * n), ("en", 1, "a", n), ("en", 1, "b", n + 1), ("en", 2, "a b", n - 1)], "lang string, words int, phrase string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, least: counts)
    assert mined(mine_phrases(counts)) == [("en", 1, "a b", n - 1, n, n + 1, 3 * n, (n - 1) ** 2 * 1_000_000 // (n * (n + 1)))]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sample_corpus(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = [tuple(r) for r in read_source(spark, data_dir, "documents").select("lang", "text").collect()]
    assert mined(corpus_phrases(spark, data_dir)) == plain_phrases(rows)


def test_empty_table_and_clashing_columns(spark):
    schema = "lang string, text string, bucket int, n int, w1 int"
    assert mine_phrases(spark.createDataFrame([], schema)).collect() == []
    assert mined(mine_phrases(spark.createDataFrame([(None, "Big apple", 1, None, 2)] * 10, schema))) == [("und", 1, "big apple", 10, 10, 10, 20, 1_000_000)]
