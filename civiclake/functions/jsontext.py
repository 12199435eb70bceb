"""JSON text helpers that Spark's built-in JSON functions cannot express exactly.

Spark re-serializes numbers when it parses JSON (``1.50`` becomes ``1.5``) and
has no way to slice the raw text of array elements, so three small per-record
helpers run as Arrow UDFs.  Spark partitions, shuffles and aggregates their
output; the helpers only look at one record at a time, and hand results on
every few MB, so that a worker's memory does not depend on the batch.

* :func:`canonical_json` gives the canonical payload text and the record kind.
* :func:`split_json_array` gives each element of a JSON array as its exact text.
* :func:`top_level_kinds` gives the JSON value kind of each top-level key.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from json.encoder import encode_basestring

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The helpers travel to Python workers by value, so executors need nothing
# installed beyond PySpark itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KIND_OBJECT = "object"
KIND_MALFORMED = "malformed"
KIND_NOT_OBJECT = "not_object"

#: Text bytes that a worker parses before it hands on their results.
PIECE_BYTES = 2 << 20


class _Number:
    """A JSON number kept as the text it was written with."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def new_decoder() -> json.JSONDecoder:
    """A strict decoder that keeps numbers as written and rejects NaN and Infinity.

    Decoders are made per batch on the worker; they cannot be pickled.
    """
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


_WS = " \t\n\r"


def _encode_string(s: str) -> str:
    out = encode_basestring(s)
    try:
        out.encode("utf-8")
    except UnicodeEncodeError:
        # A lone surrogate escape has no UTF-8 form; keep it escaped.
        out = "".join(ch if not 0xD800 <= ord(ch) <= 0xDFFF else f"\\u{ord(ch):04x}" for ch in out)
    return out


def _dump(value, parts: list) -> None:
    if isinstance(value, dict):
        parts.append("{")
        first = True
        for key in sorted(value):
            if not first:
                parts.append(",")
            first = False
            parts.append(_encode_string(key))
            parts.append(":")
            _dump(value[key], parts)
        parts.append("}")
    elif isinstance(value, list):
        parts.append("[")
        for i, item in enumerate(value):
            if i:
                parts.append(",")
            _dump(item, parts)
        parts.append("]")
    elif isinstance(value, str):
        parts.append(_encode_string(value))
    elif isinstance(value, _Number):
        parts.append(value.text)
    elif value is True:
        parts.append("true")
    elif value is False:
        parts.append("false")
    else:
        parts.append("null")


def _parse(text: str, decoder: json.JSONDecoder):
    """Decode one JSON document; raises ValueError when it is not valid JSON."""
    try:
        return decoder.decode(text)
    except RecursionError as exc:
        raise ValueError("nesting too deep") from exc


class Canonicalizer:
    """Canonical JSON of record texts, with a C-speed path for the common case.

    Most records hold no fraction or exponent numbers; those are decoded and
    encoded by the C scanner and encoder, whose output equals the canonical
    form.  A record with such a number is decoded again keeping every number's
    text, and serialized by :func:`_dump`.
    """

    def __init__(self):
        self._inexact = False
        self.fast = json.JSONDecoder(
            parse_float=self._float, parse_int=self._int, parse_constant=_reject_constant
        )
        self.exact = new_decoder()

    def _float(self, s: str) -> float:
        self._inexact = True
        return 0.0

    def _int(self, s: str) -> int:
        if s == "-0":
            self._inexact = True
        return int(s)

    def __call__(self, text: str | None) -> tuple[str | None, str | None]:
        if text is None:
            return None, None
        self._inexact = False
        try:
            value = _parse(text, self.fast)
        except ValueError:
            return text, KIND_MALFORMED
        if not isinstance(value, dict):
            return text, KIND_NOT_OBJECT
        if not self._inexact:
            out = json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))
            try:
                out.encode("utf-8")
                return out, KIND_OBJECT
            except UnicodeEncodeError:
                pass
        parts: list = []
        _dump(_parse(text, self.exact), parts)
        return "".join(parts), KIND_OBJECT


def canonical_text(text: str | None, canonicalizer: Canonicalizer | None = None) -> tuple[str | None, str | None]:
    """(payload, kind) of one record text.

    An object becomes compact JSON with keys sorted by code point at every
    depth, strings escaping only quote, backslash and control characters,
    numbers as written and nulls kept.  Anything else keeps its text and is
    classed ``malformed`` (not JSON) or ``not_object`` (JSON of another kind).
    """
    return (canonicalizer or Canonicalizer())(text)


def array_elements(text: str | None, decoder: json.JSONDecoder | None = None) -> list | None:
    """Exact text of each element of a JSON array, or None when it is not one."""
    if text is None:
        return None
    decoder = decoder or new_decoder()
    n = len(text)
    i = 0
    while i < n and text[i] in _WS:
        i += 1
    if i >= n or text[i] != "[":
        return None
    i += 1
    elements: list = []
    try:
        while True:
            while i < n and text[i] in _WS:
                i += 1
            if i < n and text[i] == "]" and not elements:
                i += 1
                break
            _, end = decoder.raw_decode(text, i)
            elements.append(text[i:end])
            i = end
            while i < n and text[i] in _WS:
                i += 1
            if i < n and text[i] == ",":
                i += 1
                continue
            if i < n and text[i] == "]":
                i += 1
                break
            return None
    except (ValueError, RecursionError):
        return None
    while i < n and text[i] in _WS:
        i += 1
    return elements if i == n else None


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, _Number):
        return "int" if not any(ch in value.text for ch in ".eE") else "float"
    if isinstance(value, str):
        return "str"
    if isinstance(value, list):
        return "list"
    return "dict"


def value_kinds(text: str | None, decoder: json.JSONDecoder | None = None) -> dict | None:
    """JSON kind of every top-level value of an object; None when not an object."""
    if text is None:
        return None
    try:
        value = _parse(text, decoder or new_decoder())
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    return {key: _kind(v) for key, v in value.items()}


def quote_decimals(payload) -> Column:
    """Canonical JSON with the fraction and exponent numbers of its members as text.

    Spark's JSON functions write such numbers anew (``11201.50`` becomes
    ``11201.5``); as text they keep their spelling.  Within a string, a quote
    always follows a backslash, so only members match.
    """
    number = r"-?[0-9]+(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)"
    return F.regexp_replace(payload, rf'(?<!\\)":({number})(?=[,}}])', '":"$1"')


_CANONICAL_TYPE = T.StructType(
    [T.StructField("payload", T.StringType()), T.StructField("kind", T.StringType())]
)


def _pieces(batches: Iterator[pa.Array]) -> Iterator[list]:
    """The texts of Arrow batches, a few MB at a time; a batch of large texts may hold far more."""
    for texts in batches:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
        for start, end in zip(bounds, bounds[1:]):
            yield texts.slice(start, end - start).to_pylist()


@F.arrow_udf(_CANONICAL_TYPE)
def canonical_json(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Struct of (payload, kind) per record text; see :func:`canonical_text`."""
    canon = Canonicalizer()
    for texts in _pieces(batches):
        pairs = [canon(t) for t in texts]
        columns = [pa.array([p for p, _ in pairs], pa.string()), pa.array([k for _, k in pairs], pa.string())]
        yield pa.StructArray.from_arrays(columns, ["payload", "kind"])


@F.arrow_udf(T.ArrayType(T.StringType()))
def split_json_array(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Array of exact element texts per body; null when the body is not a JSON array."""
    decoder = new_decoder()
    for texts in _pieces(batches):
        yield pa.array([array_elements(t, decoder) for t in texts], pa.list_(pa.string()))


@F.arrow_udf(T.MapType(T.StringType(), T.StringType()))
def top_level_kinds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Map of top-level key to value kind (str, int, float, bool, list, dict, null)."""
    decoder = new_decoder()
    for texts in _pieces(batches):
        kinds = (value_kinds(t, decoder) for t in texts)
        yield pa.array([None if k is None else list(k.items()) for k in kinds], pa.map_(pa.string(), pa.string()))


def kind_of(text: str | None, decoder: json.JSONDecoder) -> str | None:
    """``object``, ``not_object`` or ``malformed`` for one text, without re-serializing it."""
    if text is None:
        return None
    try:
        value = _parse(text, decoder)
    except ValueError:
        return KIND_MALFORMED
    return KIND_OBJECT if isinstance(value, dict) else KIND_NOT_OBJECT


@F.arrow_udf(T.StringType())
def json_kind(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Kind of each text: ``object``, ``not_object`` (other valid JSON) or ``malformed``."""
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    for texts in _pieces(batches):
        yield pa.array([kind_of(t, decoder) for t in texts], pa.string())
