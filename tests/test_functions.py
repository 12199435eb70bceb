"""Column helpers: canonical JSON, array slicing, trimming, times, boroughs, hour rounding."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from civiclake.functions import jsontext
from civiclake.functions.jsontext import array_elements, canonical_text, split_json_array, value_kinds
from civiclake.functions.text import clean_text, normalize_borough
from civiclake.functions.times import is_usable_time, parse_utc_time
from civiclake.operators.bronze import fingerprint
from civiclake.operators.silver import resolution_hours_expr


def test_canonical_json_ignores_key_order_spacing_and_escapes():
    a, kind = canonical_text('{"b": "x\\u00e9", "a": {"d": 1, "c": [1.50, null]}}')
    b, _ = canonical_text('{"a":{"c":[1.50,null],"d":1},"b":"xé"}')
    assert kind == "object"
    assert a == b == '{"a":{"c":[1.50,null],"d":1},"b":"xé"}'


def test_canonical_json_escapes_only_quote_backslash_and_control_characters():
    out, _ = canonical_text('{"k": "q\\" b\\\\ n\\n t\\t x\\u0001 s/ \\u007f"}')
    assert out == '{"k":"q\\" b\\\\ n\\n t\\t x\\u0001 s/ \x7f"}'


def test_canonical_json_keeps_numbers_as_written():
    out, _ = canonical_text('{"x": 1e5, "y": -0, "z": 10001, "w": 40.50}')
    assert out == '{"w":40.50,"x":1e5,"y":-0,"z":10001}'


def test_non_objects_keep_their_text():
    # Deliberately broken record texts, made up for the test.
    for text, kind in [("[1]", "not_object"), ("null", "not_object"), ('"s"', "not_object"), ("7", "not_object"),
                       ('{"a":1,}', "malformed"), ("{bad", "malformed"), ("", "malformed"), ("<html>", "malformed"),
                       ('{"a": NaN}', "malformed")]:
        assert canonical_text(text) == (text, kind)


def test_array_elements_are_exact_slices():
    body = '[ {"b": 1, "a": "x"},{"a":2} , null,[1, 2] ]'
    assert array_elements(body) == ['{"b": 1, "a": "x"}', '{"a":2}', "null", "[1, 2]"]
    assert array_elements("[]") == []
    assert array_elements('{"message": "error"}') is None
    assert array_elements('[{"a":1},') is None


def test_large_batches_are_handed_on_in_pieces(monkeypatch):
    """A worker must not hold the elements of all pages of a batch."""
    monkeypatch.setattr(jsontext, "PIECE_BYTES", 1000)
    bodies = ['[{"a":"' + "x" * 390 + '"}]', None, "[]", "{}"] * 50
    found = list(split_json_array.func(iter([pa.array(bodies), pa.array([], pa.string())])))
    assert [e for piece in found for e in piece.to_pylist()] == [array_elements(b) for b in bodies]
    assert len(found) >= 20 and max(len(piece) for piece in found) <= 12


def test_filter_on_payload_parses_records_once(spark):
    rows = spark.createDataFrame([('{"b": 1, "a": 2}',), ("[1]",), (None,)], "record string")
    objects = fingerprint(rows).filter("record_kind = 'object'").select("raw_payload", "record_hash")
    assert objects._jdf.queryExecution().executedPlan().toString().count("canonical_json") == 1
    assert [r["raw_payload"] for r in objects.collect()] == ['{"a":2,"b":1}']


def test_value_kinds():
    kinds = value_kinds('{"s": "1", "i": 1, "f": 1.0, "e": 1e3, "b": true, "l": [], "d": {}, "n": null}')
    assert kinds == {"s": "str", "i": "int", "f": "float", "e": "float", "b": "bool", "l": "list", "d": "dict", "n": "null"}


def test_clean_text_trims_unicode_whitespace(spark):
    df = spark.createDataFrame([("\t Noise \n",), ("  ",), (None,), ("　a  b ",)], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["Noise", None, None, "a  b"]


def test_time_grammar(spark):
    cases = [
        ("2024-01-01T23:00:00-05:00", dt.datetime(2024, 1, 2, 4, 0)),
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10, 0)),
        ("2024-01-01T10:00:00.000Z", dt.datetime(2024, 1, 1, 10, 0)),
        (" 2024-01-01T10:00:00.5 ", dt.datetime(2024, 1, 1, 10, 0, 0, 500000)),
        ("2024", None), ("10:00:00", None), ("bad", None), ("2024/03/02", None), ("not-a-date", None),
        ("", None), ("2024-13-01T00:00:00", None), (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    rows = df.select(F.date_format(parse_utc_time("s"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"), is_usable_time("s").alias("u")).collect()
    for (text, want), row in zip(cases, rows):
        want_text = want.strftime("%Y-%m-%d %H:%M:%S.%f") if want else None
        assert row["t"] == want_text, text
        assert row["u"] == (want is not None), text


def test_borough_normalization(spark):
    raw = ["BKLYN", "new york", None, " bx ", "new  york", "MN", "QN", "SI", "BK", "Unspecified", "", "OUTSIDE CITY", "Queens"]
    df = spark.createDataFrame([(r,) for r in raw], "b string")
    got = [r[0] for r in df.select(normalize_borough("b")).collect()]
    assert got == ["BROOKLYN", "MANHATTAN", None, "BRONX", "MANHATTAN", "MANHATTAN", "QUEENS", "STATEN ISLAND",
                   "BROOKLYN", "UNSPECIFIED", None, "OUTSIDE CITY", "QUEENS"]


def test_resolution_hours_round_half_up_in_integers(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    secs = [0, 450, 9630, -1, 17, 18, 7200]
    df = spark.createDataFrame([(base, base + dt.timedelta(seconds=s)) for s in secs], "c timestamp, d timestamp")
    got = [r[0] for r in df.select(resolution_hours_expr(F.col("c"), F.col("d"))).collect()]
    assert got == [0.0, 0.13, 2.68, None, 0.0, 0.01, 2.0]
