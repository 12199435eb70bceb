"""Extract files read in ranges of 97 bytes, compared with reading every file whole.  The records are made up for the tests."""

import json
import random

import pytest
from pyspark.sql import functions as F

from civiclake.sources.json_ranges import depth_changes
from civiclake.sources.landing import read_landed_json, records_of_files

FILES = {
    "plain": '[{"a": 1}, {"b":"x"},\n {"c": null}]\n',
    "quotes": r'[{"a":"}{][\""},{"b\\":"\\"},{"c":"say \"}, {\" twice"}]',
    "nested": '[{"a":{"b":[{"c":1},{}]}},{"d":[[],[{}]]} , {}]',
    "others": '[1, "x}", {"a":1}, [2,{"b":3}], null, {"c":1.50}, true]',
    "scalars": '[1, 2, "three"]',
    "empty_array": " [ ] ",
    "empty": "",
    "blank": " \n \n",
    "mark": '﻿[{"a":"é}"},{"b":"日本"}]',
    "mark_lines": '﻿{"a":1}\n{"b":2}',
    "lines": '{"a":1}\r\n\r\n  {"b":"}"}  \n[3]\nnot json\n{"c":4}',
    "cut_off": '[{"a":1},{"b":',
    "cut_after_object": '[{"a":1},{"b":2}',
    "cut_inside_object": '[{"a":1},{"b":2',
    "brace_after_end": '[{"a":1}]}',
    "comma_at_end": '[{"a":1},]',
    "no_comma": '[{"a":1}{"b":2}]',
    "two_arrays": '[{"a":1}] [{"b":2}]',
    "bad_element": '[{"a":1},{b:2},{"c":3}]',
}


@pytest.fixture
def small_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def rows(df):
    return sorted((r["file_path"].rsplit("/", 1)[-1], r["line_number"], r["record"]) for r in df.collect())


def read_whole(spark, folder):
    return records_of_files(spark.read.text(str(folder), wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), "value"))


def test_small_ranges_give_the_rows_of_whole_files(spark, tmp_path, small_ranges):
    rng = random.Random(3)
    letters = ['"', "\\", "{", "}", "[", "]", ",", ":", " ", "é", "a"]
    records = [{"".join(rng.choices(letters, k=3)): ["".join(rng.choices(letters, k=rng.randrange(9))), {"x": i}]} for i in range(40)]
    for name, text in (FILES | {"random": json.dumps(records, ensure_ascii=False)}).items():
        (tmp_path / f"{name}.json").write_text(text, encoding="utf-8", newline="")
    found = rows(read_landed_json(spark, str(tmp_path)))
    assert found == rows(read_whole(spark, tmp_path))
    assert [json.loads(r[2]) for r in sorted(found, key=lambda r: r[1]) if r[0] == "random.json"] == records


def test_depth_depends_on_where_the_text_begins():
    assert depth_changes('[{"a":1') == (False, 1, 0)
    assert depth_changes('x","b":{') == (True, 0, 0)
