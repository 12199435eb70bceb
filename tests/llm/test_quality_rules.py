"""Text statistics against a plain version, and outliers among made-up documents."""

import random
import re

import pytest

from civiclake.llm.quality_rules import count_text, judge_quality, quality_verdicts
from civiclake.sources.tables import read_source

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated windows), rule by rule."""
    text = text or ""
    words = WORD.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    places = {}
    for i, window in enumerate(windows):
        places.setdefault(window, []).append(i)
    marked = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(marked)


def test_counts_equal_plain_version():
    rng = random.Random(2)
    texts = ["", " \n\t", "a a a a a", "a b c a b c a b", "x\n x\nx\n\n\nx", "é日 # **   \x1c b", "a\vb\fc\rd\r\nd"]
    texts += ["".join(rng.choices(["a", "b", "é", " ", "\n", "#", "c "], k=rng.randint(1, 80))) for _ in range(2000)]
    for text in texts:
        assert count_text(text.encode())[:5] == plain_counts(text), repr(text)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sample_corpus(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] for r in read_source(spark, data_dir, "documents").select("doc_id", "text").collect()}
    found = quality_verdicts(spark, data_dir).collect()
    assert {r["doc_id"] for r in found} == set(texts)
    for row in found:
        counts = plain_counts(texts[row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == counts
        assert row["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row["base_failed"] and row["kept"])


def prose(rng: random.Random) -> str:
    """Made-up sentences."""
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.choice([2, 3, 4, 5, 5, 6, 7, 8]))) for _ in range(rng.randint(80, 300))]
    return " ".join(w.capitalize() if i % 11 == 0 else w + "." if i % 11 == 10 else w for i, w in enumerate(words))


def test_outliers_go_and_prose_stays(spark):
    rng = random.Random(6)
    good = [(i, prose(rng), "en", "web", 1) for i in range(600)]
    bad = [(1000 + i, re.sub("[aeiou]", lambda m: rng.choice("#*$|"), prose(rng)), "en", "web", 1) for i in range(60)]
    bad += [(2000 + i, prose(rng).upper().replace(" ", "! ? "), "en", "web", 1) for i in range(60)]
    bad += [(4000 + i, re.sub("[aeiou]", lambda m: rng.choice("#*$|"), prose(rng)), lang, "web", 1) for i, lang in enumerate([None, "is", "mt"])]
    odd = [(3000, None, None, None, None), (3001, "", "en", None, 1), (3002, prose(rng), None, None, 1), (3003, prose(rng) * 40, "en", "web", 1), (0, good[0][1], "en", "web", 1)]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string, source string, distance int")
    kept = {}
    for row in judge_quality(docs).collect():
        assert kept.setdefault(row["doc_id"], row["kept"]) == row["kept"]
    assert sum(kept[i] for i in range(600)) >= 597
    assert not any(kept[row[0]] for row in bad)
    assert (kept[3000], kept[3001], kept[3002]) == (False, False, True)  # the only one of its language: judged among all


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []
