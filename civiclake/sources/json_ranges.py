"""Large extract files read in byte ranges, so that one file can use many tasks.

A range of a JSON array may begin anywhere, also inside a string.  Spark's text
source cuts the files at closing braces; then

1. every range counts its quotes and brackets for both cases, that it begins
   outside or inside a string;
2. sums over the ranges of a file (one small row each) tell which case holds
   and how deep in the array each range begins;
3. every range yields its text in pieces that end with a top-level object, and
   pieces that lie across a border are joined.

JSON-lines files are cut at their line ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.jsontext import array_elements, new_decoder
from civiclake.sources.landing import warn_rejected
from civiclake.sources.workspace import new_run_folder

_ESCAPE = re.compile(r"\\.", re.DOTALL)
_BLANK = " \t\r\n"
_RANGE = ("file_path", "start")


def depth_changes(text: str) -> tuple[bool, int, int]:
    """For text that is followed by a closing brace: whether its quotes are odd, and by how much the depth
    changes if it begins outside or inside a string."""
    parts = _ESCAPE.sub("", text).split('"')
    odd = len(parts) % 2 == 0
    outside, inside = (sum(p.count("{") + p.count("[") - p.count("}") - p.count("]") for p in parts[e::2]) for e in (0, 1))
    return odd, outside - (not odd), inside - odd


def _read_ranges(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Text between separators, in order within each range of a file."""
    source = spark.read.option("lineSep", separator).text(path)
    return source.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("start"), F.col("_metadata.file_size").alias("size"), "value")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 1, one row per piece of text."""
    for batch in batches:
        odd, outside, inside = zip(*map(depth_changes, batch.column("value").to_pylist())) if batch.num_rows else ((), (), ())
        found = [pa.array(odd, pa.bool_()), pa.array(outside, pa.int64()), pa.array(inside, pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("file_path", "start", "size", "n_bytes", "first")] + found, ["file_path", "start", "size", "n_bytes", "first", "odd", "outside", "inside"])


def _sum_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 1, one row per range of a task: the pieces' changes, one after the other."""
    key, total = None, None
    names = ["file_path", "start", "size", "n_bytes", "first", "odd", "outside", "inside"]
    for batch in _measure(batches):
        for path, start, size, n_bytes, first, odd, outside, inside in zip(*(batch.column(c).to_pylist() for c in names)):
            if (path, start) != key:
                if key:
                    yield pa.RecordBatch.from_pylist([total], _SUMS)
                key, total = (path, start), dict.fromkeys(names, 0) | {"file_path": path, "start": start, "size": size, "first": None, "odd": False}
            if total["odd"]:
                outside, inside = inside, outside
            total["outside"] += outside
            total["inside"] += inside
            total["odd"] ^= odd
            total["n_bytes"] += n_bytes
            total["first"] = total["first"] or first
    if key:
        yield pa.RecordBatch.from_pylist([total], _SUMS)


_SUMS = pa.schema([("file_path", pa.string()), ("start", pa.int64()), ("size", pa.int64()), ("n_bytes", pa.int64()), ("first", pa.string()), ("odd", pa.bool_()), ("outside", pa.int64()), ("inside", pa.int64())])


def _cut_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 3: text up to and with each top-level object; what is left at the end of a range is not ``ended``."""
    key, held, number, inside, depth = None, [], 0, False, 0

    def piece(ended: bool) -> dict:
        text = "}".join(held) + "}"
        return {"file_path": key[0], "start": key[1], "number": number, "text": text, "ended": ended}

    for batch in batches:
        rows = []
        for path, start, value, begins_inside, begins_at in zip(*(batch.column(c).to_pylist() for c in ("file_path", "start", "value", "in_string", "depth"))):
            if (path, start) != key:
                if held:
                    rows.append(piece(False))
                key, held, number, inside, depth = (path, start), [], 0, begins_inside, begins_at
            odd, *changes = depth_changes(value)
            depth += changes[inside]
            inside ^= odd
            held.append(value)
            if not inside and depth == 1:
                rows.append(piece(True))
                held, number = [], number + 1
        yield pa.RecordBatch.from_pylist(rows, _PIECES)
    if held:
        yield pa.RecordBatch.from_pylist([piece(False)], _PIECES)


_PIECES = pa.schema([("file_path", pa.string()), ("start", pa.int64()), ("number", pa.int64()), ("text", pa.string()), ("ended", pa.bool_())])


def piece_elements(text: str, is_first: bool, is_last: bool, decoder=None) -> list[str] | None:
    """The array elements in one piece of an array's text; None if it can't be part of a valid array."""
    text = text.strip(_BLANK)
    if is_last:
        if not text.endswith("]"):
            return None
        text = text[:-1].rstrip(_BLANK)
    if not is_first and is_last and not text:
        return []
    if text[:1] != ("[" if is_first else ","):
        return None
    found = array_elements(f"[{text[1:]}]", decoder)
    return None if not found and not (is_first and is_last) else found


def _split_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = new_decoder()
    for batch in batches:
        kept = ["file_path", "start", "number", "ended"]
        starts, numbers, ended, texts = (batch.column(c).to_pylist() for c in ("start", "number", "ended", "text"))
        # the brace after the last piece of a file is not in the file
        found = [piece_elements(t if e else t[:-1], s == n == 0, not e, decoder) for s, n, e, t in zip(starts, numbers, ended, texts)]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found, pa.list_(pa.string()))], [*kept, "elements"])


def _number(rows: DataFrame, order: str, size) -> DataFrame:
    """Add ``before``: the records in a file before each row, from sums per range and within each range."""
    ranges = rows.groupBy(*_RANGE).agg(F.sum(size).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*_RANGE, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*_RANGE).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("before", F.coalesce(F.sum(size).over(within), F.lit(0))).join(ranges, [*_RANGE]).withColumn("before", F.col("before") + F.col("offset"))


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_json_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Records of the JSON-array and JSON-lines files under ``path``: file_path, line_number, record.

    The rows are those of :func:`civiclake.sources.landing.records_of_files`;
    arrays that are not valid are rejected with a warning.  A range has
    ``spark.sql.files.maxPartitionBytes``.  One row of about 100 bytes per range
    is sent to all tasks: less than 1 MB for each TB of files.  Elements between
    two objects stay in one piece, so an array without objects is read by one task.
    """
    run = new_run_folder(spark, "json-ranges")
    source = _read_ranges(spark, path, "}")
    first = F.substring(F.regexp_replace("value", r"^\s+", ""), 1, 1)
    measured = source.select("*", (F.octet_length("value") + 1).cast("long").alias("n_bytes"), F.nullif(first, F.lit("")).alias("first"))
    sums = _stored(measured.mapInArrow(_sum_range, "file_path string, start long, size long, n_bytes long, first string, odd boolean, outside long, inside long"), f"{run}/sums")
    before = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_string = F.coalesce(F.sum(F.col("odd").cast("long")).over(before), F.lit(0)) % 2 == 1
    states = sums.select("*", in_string.alias("in_string"), (F.first("first", ignorenulls=True).over(whole) == "[").alias("is_array"))
    change = F.when(F.col("in_string"), F.col("inside")).otherwise(F.col("outside"))
    states = _stored(states.select(*_RANGE, "in_string", "is_array", F.coalesce(F.sum(change).over(before), F.lit(0)).alias("depth")), f"{run}/states")

    arrays = source.join(F.broadcast(states.where("is_array").drop("is_array")), [*_RANGE])
    pieces = _stored(arrays.mapInArrow(_cut_ranges, "file_path string, start long, number long, text string, ended boolean"), f"{run}/pieces")
    # a piece that has not ended goes on with the first ones of the next ranges
    border = pieces.where("number = 0 OR NOT ended")
    in_file = Window.partitionBy("file_path").orderBy("start", "number").rowsBetween(Window.unboundedPreceding, -1)
    border = border.withColumn("piece", F.coalesce(F.sum(F.col("ended").cast("long")).over(in_file), F.lit(0)))
    parts = F.array_sort(F.collect_list(F.struct("start", "number", "text")))
    joined = border.groupBy("file_path", "piece").agg(parts.alias("parts"), F.max("ended").alias("ended"))
    joined = joined.select("file_path", F.col("parts")[0]["start"].alias("start"), F.col("parts")[0]["number"].alias("number"), F.array_join("parts.text", "").alias("text"), "ended")
    complete = pieces.where("number > 0 AND ended").unionByName(joined)
    split = complete.mapInArrow(_split_pieces, "file_path string, start long, number long, ended boolean, elements array<string>")
    elements = _stored(split, f"{run}/elements")

    # A valid array ends after its last object, so its last piece is the only one that has not ended.  The text source hides
    # whether a file ends with a brace; the bytes tell, also without the three of a byte-order mark.
    braced = sums.groupBy("file_path").agg(F.max("size").alias("size"), F.sum("n_bytes").alias("n")).where("n IN (size, size - 3)").select("file_path")
    broken = elements.groupBy("file_path").agg(F.count_if(~F.col("ended")).alias("ends"), F.count_if(F.col("elements").isNull()).alias("bad")).where("ends <> 1 OR bad > 0")
    array_files = states.where("is_array").select("file_path").distinct()
    rejected = _stored(broken.select("file_path").union(braced.join(array_files, "file_path")).distinct(), f"{run}/rejected")
    warn_rejected(rejected)
    valid = _number(elements.join(rejected, "file_path", "left_anti"), "number", F.size("elements"))
    from_arrays = valid.select("file_path", "before", F.posexplode("elements").alias("pos", "record"))

    line_files = states.where("NOT coalesce(is_array, false)").select("file_path").distinct()
    lines = _read_ranges(spark, path, "\n").select(*_RANGE, F.regexp_replace("value", r"^\s+|\s+$", "").alias("record"), F.monotonically_increasing_id().alias("number"))
    lines = _stored(lines.join(F.broadcast(line_files), "file_path").where("record <> ''"), f"{run}/lines")
    from_lines = _number(lines, "number", F.lit(1)).select("file_path", "before", F.lit(0).alias("pos"), "record")
    return from_arrays.unionByName(from_lines).select("file_path", (F.col("before") + F.col("pos") + 1).cast("int").alias("line_number"), "record")
