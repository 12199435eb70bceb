"""Secret scan, checked against Python's regular expressions.  Every secret here is made up for the tests."""

import random
import re
from hashlib import sha256

import pytest

from civiclake.llm.secret_scan import ANY, COMMON_RULES, RULES, Rule, corpus_secrets, find_secrets, trigram_query
from civiclake.sources.tables import read_source


def plain_secrets(text: str | None, rules=RULES) -> list[tuple[int, int, int, str]]:
    found = []
    for number, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(match[rule.group]) >= rule.least:
                found.append((match.start(), number, match.end(), rule.kind))
    return sorted(found)


PARTS = [
    "password", "PassWD", "ſecret", "secret", "Token", "api_key", "APIKEY", "'", '"', " ", " ", ":", "=", "a1b2c3d4e5f6", "0123456789abcdef", "short",
    "AKIA", "AKIAQWERTYUIOP1234", "ghp_" + "a1" * 18, "AIza" + "x-" * 18, "xoxb-1234567890", "sk_live_" + "9z" * 8, "eyJhbGc.eyJzdWI.sig", "-----BEGIN RSA PRIVATE KEY-----",
    "https://me:pw@host/", "é", "\U0001f511", "\n", "K", ".",
]


def test_equals_plain_expressions(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.randint(0, 40)))) for i in range(600)]
    rows += [(1000, None), (1001, ""), (1002, "token=secret: abcdefghijklmnop"), (None, "token: abcdefghijklmnop"), (1003, "0123456789abcdef " * 2000)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in found} == {i: plain_secrets(t) for i, t in rows}


def test_queries_hold_in_every_match():
    assert trigram_query("[0-9a-f]+") == ANY == trigram_query("ab") == trigram_query("(abcd)?") == trigram_query("(abcd|.)x")
    assert trigram_query("A(?:b|cd)e[0-9]*fgh") == {frozenset(["abe", "fgh"]), frozenset(["acd", "cde", "fgh"])}
    assert trigram_query("(?:abc|abcd)+") == {frozenset(["abc"])}
    for rule, sample in zip(RULES, ["PASSWD = abcdefghijkl", "AKIAQWERTYUIOP1234"]):
        assert re.search(rule.pattern, sample) and any(all(t in sample.lower() for t in clause) for clause in trigram_query(rule.pattern))


def test_repeated_rows_own_rules_and_clashing_columns(spark):
    schema = "doc_id long, text string, key int, secrets int, rules int, m0 int"
    docs = spark.createDataFrame([(1, "xyz12", 1, 2, 3, 4), (1, "xyz12", None, 2, 3, 4), (1, "other", 1, 2, 3, 4)], schema)
    found = find_secrets(docs, (Rule("own", "xyz[0-9]+"),)).collect()
    assert sorted([tuple(s) for s in r["secrets"]] for r in found) == [[], [(0, 0, 5, "own")], [(0, 0, 5, "own")]]
    assert find_secrets(docs, (Rule("digits", "[0-9]+"),)).count() == 3
    assert find_secrets(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sample_corpus(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for doc_id, text in read_source(spark, data_dir, "documents").select("doc_id", "text").collect():
        spans = plain_secrets(text)
        base = [s for s in spans if s[1] < len(COMMON_RULES)]
        common, every = (",".join(f"{kind}:{start}:{end}" for start, _, end, kind in own) for own in (base, spans))
        expected[doc_id] = (*(sum(s[1] == n for s in base) for n in range(3)), sha256(common.encode()).hexdigest(), every)
    assert {r[0]: tuple(r)[1:] for r in corpus_secrets(spark, data_dir).collect()} == expected
