"""Data quality checks, reconciliation across layers, and the three gates.

Every check is one aggregation pass; single-row results are combined by
union and aggregation, never by joining one-row tables.  Gates return rows of
(check, observed, expected, passed); :func:`raise_on_failure` turns a failing
report into an error after it has been computed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from civiclake.functions.jsontext import top_level_kinds
from civiclake.functions.text import trim_unicode
from civiclake.functions.times import floor_div
from civiclake.operators.bronze import payload_field
from civiclake.settings import EXPECTED_BOROUGHS

REPORT_COLUMNS = ("check", "observed", "expected", "passed")


class QualityGateError(ValueError):
    """A gate found failing checks."""


def raise_on_failure(report: list[Row], gate: str) -> None:
    """Raise when any row of a collected gate report did not pass."""
    failed = [r for r in report if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check']}={r['observed']} (expected {r['expected']})" for r in failed)
        raise QualityGateError(f"{gate} failed: {detail}")


def _blank(c: str) -> Column:
    col = F.col(c)
    return col.isNull() | (trim_unicode(col) == F.lit(""))


def _report(rows: list[tuple[str, Column, Column | int]], df: DataFrame) -> DataFrame:
    """One aggregation over ``df`` producing one report row per (check, observed, expected)."""
    aggs = []
    for i, (_, observed, expected) in enumerate(rows):
        aggs.append(observed.cast("long").alias(f"o{i}"))
        exp = expected if isinstance(expected, Column) else F.lit(expected)
        aggs.append(exp.cast("long").alias(f"e{i}"))
    one = df.agg(*aggs)
    stacked = F.array(
        *[F.struct(F.lit(name).alias("check"), F.col(f"o{i}").alias("observed"), F.col(f"e{i}").alias("expected"))
          for i, (name, _, _) in enumerate(rows)]
    )
    out = one.select(F.inline(stacked))
    return out.select(
        "check",
        F.coalesce("observed", F.lit(0)).alias("observed"),
        F.coalesce("expected", F.lit(0)).alias("expected"),
        (F.coalesce("observed", F.lit(0)) == F.coalesce("expected", F.lit(0))).alias("passed"),
    )


# -- field-level checks -------------------------------------------------------


def declared_fields(field_specs: DataFrame) -> list[dict]:
    """The declared source fields as plain rows (a fixed, small metadata table)."""
    return [r.asDict() for r in field_specs.orderBy("field_name").collect()]


def _payload_map(df: DataFrame) -> Column:
    """Top-level keys of an object payload mapped to their value text; null for other payloads."""
    parsed = F.from_json(F.col("raw_payload"), "map<string,string>")
    if "record_kind" in df.columns:
        return F.when(F.col("record_kind") == F.lit("object"), parsed)
    return F.when(F.col("raw_payload").startswith("{"), parsed)


def payload_null_counts(dedup: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Per declared field, records where it is absent, JSON null or ''; non-objects miss every field."""
    names = [f["field_name"] for f in declared_fields(field_specs)]
    if not names:
        return dedup.sparkSession.createDataFrame([], "field_name string, missing_rows bigint")
    with_map = dedup.select(_payload_map(dedup).alias("_m"))
    missing = [F.count_if(F.coalesce(F.col("_m")[n], F.lit("")) == F.lit("")).alias(f"m{i}") for i, n in enumerate(names)]
    one = with_map.agg(*missing)
    stacked = F.array(*[F.struct(F.lit(n).alias("field_name"), F.col(f"m{i}").alias("missing_rows")) for i, n in enumerate(names)])
    return one.select(F.inline(stacked)).select("field_name", F.col("missing_rows").cast("long"))


def required_fields_check(dedup: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Failures per required field (zeros included) and one overall verdict."""
    required = {f["field_name"] for f in declared_fields(field_specs) if f["required"]}
    counts = payload_null_counts(dedup, field_specs).filter(F.col("field_name").isin(*required) if required else F.lit(False))
    verdict = F.max(F.col("missing_rows")).over(Window.partitionBy())
    return counts.select(
        "field_name", F.col("missing_rows").alias("failures"), (F.coalesce(verdict, F.lit(0)) == 0).alias("all_passed")
    )


def field_conformance(dedup: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Per object record: required fields absent, keys not declared, and whether nothing is missing."""
    specs = declared_fields(field_specs)
    required = sorted(f["field_name"] for f in specs if f["required"])
    declared = sorted(f["field_name"] for f in specs)
    objects = dedup.select("record_hash", _payload_map(dedup).alias("_m")).filter(F.col("_m").isNotNull())
    keys = F.map_keys(F.col("_m"))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(n) for n in required]).cast("array<string>"), keys))
    unexpected = F.array_sort(F.array_except(keys, F.array(*[F.lit(n) for n in declared]).cast("array<string>")))
    return objects.select(
        "record_hash",
        missing.alias("missing_fields"),
        unexpected.alias("unexpected_fields"),
        (F.size(missing) == 0).alias("matches"),
    )


def type_conformance(dedup: DataFrame, field_specs: DataFrame) -> DataFrame:
    """(record, field) pairs whose non-null value has a JSON kind the spec does not allow.

    A boolean also passes where ``int`` is allowed.
    """
    specs = declared_fields(field_specs)
    if not specs:
        return dedup.sparkSession.createDataFrame(
            [], "record_hash string, field_name string, expected_types string, actual_type string"
        )
    kinds = top_level_kinds(F.col("raw_payload"))
    objects = dedup
    if "record_kind" in dedup.columns:
        objects = dedup.filter(F.col("record_kind") == F.lit("object"))
    with_kinds = objects.select("record_hash", kinds.alias("_k")).filter(F.col("_k").isNotNull())
    rows = []
    for spec in specs:
        allowed = sorted(spec["allowed_types"] or [])
        ok = list(allowed) + (["bool"] if "int" in allowed else [])
        actual = F.col("_k")[spec["field_name"]]
        bad = actual.isNotNull() & (actual != F.lit("null")) & ~actual.isin(*ok)
        rows.append(
            F.when(
                bad,
                F.struct(
                    F.lit(spec["field_name"]).alias("field_name"),
                    F.lit(", ".join(allowed)).alias("expected_types"),
                    actual.alias("actual_type"),
                ),
            )
        )
    exploded = with_kinds.select("record_hash", F.explode(F.filter(F.array(*rows), lambda x: x.isNotNull())).alias("_m"))
    return exploded.select("record_hash", "_m.field_name", "_m.expected_types", "_m.actual_type")


# -- duplicates and keys --------------------------------------------------------


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys seen in more than one row, with their row count; null and empty keys are ignored."""
    rows = df.filter(F.col(key).isNotNull() & (F.col(key) != F.lit("")))
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_count")).filter(F.col("duplicate_count") > 1)


def duplicate_summary(df: DataFrame, key: str) -> DataFrame:
    """Keys repeated, extra rows (sum of n - 1) and their share of all rows, 4 decimals half-up.

    Two-level aggregation: per key (partial on the map side), then one row.
    """
    per_key = df.groupBy(F.when(F.col(key) != F.lit(""), F.col(key)).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    keyed = F.col("_key").isNotNull()
    one = per_key.agg(
        F.sum("_n").alias("rows"),
        F.count_if(keyed & (F.col("_n") > 1)).alias("duplicate_key_count"),
        F.sum(F.when(keyed & (F.col("_n") > 1), F.col("_n") - 1).otherwise(0)).alias("duplicate_row_count"),
    )
    rows = F.coalesce(F.col("rows"), F.lit(0))
    dup = F.coalesce(F.col("duplicate_row_count"), F.lit(0))
    halves = floor_div(dup * 20_000 + rows, F.greatest(rows, F.lit(1)) * 2)  # half-up in integers
    ratio = F.when(rows > 0, halves.cast("double") / 10_000).otherwise(F.lit(0.0))
    return one.select(
        F.lit(key).alias("key_field"),
        F.coalesce("duplicate_key_count", F.lit(0)).cast("long").alias("duplicate_key_count"),
        dup.cast("long").alias("duplicate_row_count"),
        ratio.alias("duplicate_ratio"),
        dup.cast("double").alias("_dup"),
        rows.cast("double").alias("_rows"),
    )


def key_profile(silver: DataFrame, key: str = "request_id") -> DataFrame:
    """Total rows, exact distinct non-null keys and null keys."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    )


def null_report(raw_bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Null-or-blank counts of bronze payload and hash and silver id, times and hash."""
    b = raw_bronze.agg(
        F.count_if(_blank("raw_payload")).alias("p"), F.count_if(_blank("record_hash")).alias("h")
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("bronze.service_requests_raw").alias("table_name"), F.lit("raw_payload").alias("column_name"), F.col("p").alias("n")),
                F.struct(F.lit("bronze.service_requests_raw").alias("table_name"), F.lit("record_hash").alias("column_name"), F.col("h").alias("n")),
            )
        )
    )
    s = silver.agg(
        F.count_if(_blank("request_id")).alias("i"),
        F.count_if(F.col("created_at").isNull()).alias("c"),
        F.count_if(F.col("created_date").isNull()).alias("d"),
        F.count_if(_blank("record_hash")).alias("h"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("silver.service_requests_clean").alias("table_name"), F.lit("request_id").alias("column_name"), F.col("i").alias("n")),
                F.struct(F.lit("silver.service_requests_clean").alias("table_name"), F.lit("created_at").alias("column_name"), F.col("c").alias("n")),
                F.struct(F.lit("silver.service_requests_clean").alias("table_name"), F.lit("created_date").alias("column_name"), F.col("d").alias("n")),
                F.struct(F.lit("silver.service_requests_clean").alias("table_name"), F.lit("record_hash").alias("column_name"), F.col("h").alias("n")),
            )
        )
    )
    return b.unionByName(s).select("table_name", "column_name", F.col("n").cast("long").alias("null_or_blank_rows"))


# -- reconciliation --------------------------------------------------------------


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """(layer, row_count) for each named layer, in one union and aggregation."""
    tagged = None
    for name, df in layers.items():
        part = df.select(F.lit(name).alias("layer"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("layer").agg(F.count(F.lit(1)).alias("row_count"))
    spark = tagged.sparkSession
    names = spark.createDataFrame([(n, i) for i, n in enumerate(layers)], "layer string, _pos int")
    return names.join(F.broadcast(counts), "layer", "left").select(
        "layer", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), "_pos"
    ).orderBy("_pos").drop("_pos")


def reconcile_counts(counts: DataFrame, baseline: str, tolerance: int = 0) -> DataFrame:
    """Each layer's count against the baseline layer's, with a signed delta and a tolerance.

    ``counts`` has one row per layer; an unknown baseline is an error.
    """
    layers = [r["layer"] for r in counts.select("layer").collect()]
    if baseline not in layers:
        raise ValueError(f"unknown baseline layer {baseline!r}; have {layers}")
    base = F.max(F.when(F.col("layer") == F.lit(baseline), F.col("row_count"))).over(Window.partitionBy())
    rows = counts.select("layer", "row_count", base.alias("expected_count")).filter(F.col("layer") != F.lit(baseline))
    delta = F.col("row_count") - F.col("expected_count")
    return rows.select(
        F.concat(F.lit(f"{baseline}_to_"), F.col("layer")).alias("comparison_name"),
        F.col("expected_count").cast("long").alias("expected_count"),
        F.col("row_count").cast("long").alias("actual_count"),
        delta.cast("long").alias("delta"),
        F.lit(tolerance).cast("long").alias("tolerance"),
        (F.abs(delta) <= F.lit(tolerance)).alias("within_tolerance"),
    )


def distinct_id_delta(raw_bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Distinct non-null ids in raw bronze and in silver, and silver minus bronze.

    Both sides are tagged and unioned, so the two exact distinct counts share
    one shuffle on the id.
    """
    ids = raw_bronze.select(F.col("source_record_id").alias("_id"), F.lit(0).alias("_side")).unionByName(
        silver.select(F.col("request_id").alias("_id"), F.lit(1).alias("_side"))
    ).filter(F.col("_id").isNotNull())
    per_id = ids.groupBy("_id").agg(F.max(F.when(F.col("_side") == 0, 1)).alias("_b"), F.max(F.when(F.col("_side") == 1, 1)).alias("_s"))
    one = per_id.agg(F.count("_b").alias("bronze_distinct_ids"), F.count("_s").alias("silver_distinct_ids"))
    return one.select(
        F.col("bronze_distinct_ids").cast("long"),
        F.col("silver_distinct_ids").cast("long"),
        (F.col("silver_distinct_ids") - F.col("bronze_distinct_ids")).cast("long").alias("id_delta"),
    )


def missing_in_silver(raw_bronze: DataFrame, silver: DataFrame, limit: int = 50) -> DataFrame:
    """A stable sample of raw bronze rows whose id never reached silver, repeats kept.

    Rows are first counted per (id, ingest date) on the map side, so a hot id
    (such as the missing-id sentinel) is one row before the anti join; only
    the first ``limit`` keys in order are expanded back to their rows.
    """
    per_key = (
        raw_bronze.filter(F.col("source_record_id").isNotNull())
        .groupBy("source_record_id", "ingest_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ids = silver.select(F.col("request_id").alias("source_record_id")).filter(F.col("source_record_id").isNotNull())
    absent = per_key.join(ids, "source_record_id", "left_anti")
    first = absent.orderBy("source_record_id", "ingest_date").limit(limit)
    expanded = first.select("source_record_id", "ingest_date", F.explode(F.sequence(F.lit(1), F.least("_n", F.lit(limit)))).alias("_i"))
    return expanded.orderBy("source_record_id", "ingest_date").limit(limit).drop("_i")


def partition_reconciliation(versions: DataFrame, silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows per created (year, month) across deduplicated object versions, silver and the fact."""
    def tag(df: DataFrame, side: int) -> DataFrame:
        return df.select(
            F.year("created_at").alias("created_year"),
            F.month("created_at").alias("created_month"),
            F.lit(side).alias("_side"),
        )

    allrows = tag(versions, 0).unionByName(tag(silver, 1)).unionByName(tag(fact, 2))
    agg = allrows.groupBy("created_year", "created_month").agg(
        F.count_if(F.col("_side") == 0).alias("versions"),
        F.count_if(F.col("_side") == 1).alias("silver_rows"),
        F.count_if(F.col("_side") == 2).alias("fact_rows"),
    )
    return agg.withColumn("balanced", F.col("silver_rows") == F.col("fact_rows"))


# -- gates -------------------------------------------------------------------------

BRONZE_LINEAGE = ("ingest_id", "source_system", "source_record_id", "ingest_timestamp", "raw_payload", "record_hash", "file_path")


def validate_bronze(dedup: DataFrame) -> DataFrame:
    """Blank lineage fields, repeated hashes and payload presence in deduplicated bronze."""
    per_hash = dedup.groupBy("record_hash").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(_blank(c) if c != "ingest_timestamp" else F.col(c).isNull()).alias(f"_b_{c}") for c in BRONZE_LINEAGE],
        F.count_if(~_blank("raw_payload")).alias("_payload"),
    )
    rows = [(f"blank_{c}", F.sum(f"_b_{c}"), 0) for c in BRONZE_LINEAGE]
    rows.append(("duplicate_record_hash", F.sum(F.when(F.col("record_hash").isNotNull(), F.col("_n") - 1).otherwise(0)), 0))
    rows.append(("rows_with_payload", F.sum("_payload"), F.sum("_n")))
    return _report(rows, per_hash)


def validate_silver(silver: DataFrame) -> DataFrame:
    """Ids, creation times, hashes, repeated ids, borough values and negative hours in silver."""
    per_id = silver.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("created_at").isNull()).alias("_c"),
        F.count_if(F.col("created_date").isNull()).alias("_d"),
        F.count_if(_blank("record_hash")).alias("_h"),
        F.count_if(F.col("resolution_time_hours") < 0).alias("_neg"),
        F.count_if(trim_unicode("request_id") == F.lit("")).alias("_blank_id"),
    )
    boroughs = silver.filter(F.col("borough").isNotNull() & ~F.col("borough").isin(*EXPECTED_BOROUGHS)).select(
        F.col("borough")
    ).distinct()
    combined = per_id.select("*", F.lit(None).cast("string").alias("_borough")).unionByName(
        boroughs.select(
            F.lit(None).cast("string").alias("request_id"),
            F.lit(0).cast("long").alias("_n"),
            F.lit(0).cast("long").alias("_c"),
            F.lit(0).cast("long").alias("_d"),
            F.lit(0).cast("long").alias("_h"),
            F.lit(0).cast("long").alias("_neg"),
            F.lit(0).cast("long").alias("_blank_id"),
            F.col("borough").alias("_borough"),
        )
    )
    rows = [
        ("missing_request_id", F.sum(F.when(F.col("request_id").isNull(), F.col("_n")).otherwise(F.col("_blank_id"))), 0),
        ("missing_created_at", F.sum("_c"), 0),
        ("missing_created_date", F.sum("_d"), 0),
        ("missing_record_hash", F.sum("_h"), 0),
        ("duplicate_request_id", F.sum(F.when(F.col("request_id").isNotNull(), F.col("_n") - 1).otherwise(0)), 0),
        ("unexpected_borough", F.count("_borough"), 0),
        ("negative_resolution_hours", F.sum("_neg"), 0),
    ]
    return _report(rows, combined)


def validate_gold(
    silver: DataFrame,
    fact: DataFrame,
    dims: dict[str, tuple[DataFrame, tuple[str, ...]]],
    volume: DataFrame,
    performance: DataFrame,
    backlog: DataFrame,
    day: _dt.date,
) -> DataFrame:
    """Fact rows against silver, repeated dimension keys, and mart totals against the fact.

    All inputs are reduced to tagged single values, unioned, and summed in one
    aggregation.
    """
    d = F.lit(day)
    open_rule = (
        F.col("created_date").isNotNull() & (F.col("created_date") <= d) & ((~F.col("is_closed")) | (F.col("closed_date") > d))
    )
    parts = [
        silver.select(F.lit("silver_rows").alias("m"), F.lit(1).cast("long").alias("v")),
        fact.select(
            F.lit("fact_rows").alias("m"), F.lit(1).cast("long").alias("v")
        ),
        fact.filter(F.col("is_closed")).select(F.lit("closed_facts").alias("m"), F.lit(1).cast("long").alias("v")),
        fact.filter(F.coalesce(open_rule, F.lit(False))).select(F.lit("open_facts").alias("m"), F.lit(1).cast("long").alias("v")),
        volume.select(F.lit("volume_total").alias("m"), F.col("request_count").cast("long").alias("v")),
        performance.select(F.lit("closed_total").alias("m"), F.col("closed_requests").cast("long").alias("v")),
        backlog.filter(F.col("snapshot_date") == d).select(
            F.lit("backlog_total").alias("m"), F.col("open_request_count").cast("long").alias("v")
        ),
    ]
    for name, (dim, keys) in dims.items():
        repeated = (
            dim.filter(F.col(keys[0]).isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select(F.lit(f"{name}_repeated_keys").alias("m"), F.lit(1).cast("long").alias("v"))
        )
        parts.append(repeated)
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    measures = ["silver_rows", "fact_rows", "closed_facts", "open_facts", "volume_total", "closed_total", "backlog_total"]
    measures += [f"{name}_repeated_keys" for name in dims]
    sums = tagged.groupBy().pivot("m", measures).agg(F.sum("v"))

    def g(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))
    checks = [
        ("fact_rows", g("fact_rows"), g("silver_rows")),
        *[(f"{name}_repeated_keys", g(f"{name}_repeated_keys"), F.lit(0)) for name in dims],
        ("volume_total", g("volume_total"), g("fact_rows")),
        ("closed_total", g("closed_total"), g("closed_facts")),
        ("backlog_total", g("backlog_total"), g("open_facts")),
    ]
    stacked = F.array(
        *[F.struct(F.lit(n).alias("check"), o.cast("long").alias("observed"), e.cast("long").alias("expected")) for n, o, e in checks]
    )
    return sums.select(F.inline(stacked)).withColumn("passed", F.col("observed") == F.col("expected"))


def quality_thresholds(
    silver: DataFrame, quarantined: DataFrame, dedup: DataFrame, dup_summary: DataFrame
) -> DataFrame:
    """Quality rates against fixed thresholds, one row per metric."""
    parts = [
        silver.select(
            F.lit(1).alias("silver_rows"),
            F.col("request_id").isNull().cast("int").alias("missing_id"),
            F.col("created_at").isNull().cast("int").alias("missing_created"),
            F.lit(0).alias("bad"),
            F.lit(0).alias("dedup_rows"),
        ),
        quarantined.select(F.lit(0), F.lit(0), F.lit(0), F.lit(1), F.lit(0)).toDF(
            "silver_rows", "missing_id", "missing_created", "bad", "dedup_rows"
        ),
        dedup.select(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(1)).toDF(
            "silver_rows", "missing_id", "missing_created", "bad", "dedup_rows"
        ),
    ]
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    sums = allrows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("silver_rows", "missing_id", "missing_created", "bad", "dedup_rows")])
    def ratio(n: str, d: str) -> Column:
        return F.when(F.col(d) > 0, F.col(n).cast("double") / F.col(d).cast("double")).otherwise(F.lit(0.0))

    dup = dup_summary.select(F.when(F.col("_rows") > 0, F.col("_dup") / F.col("_rows")).otherwise(F.lit(0.0)).alias("v"))
    base = sums.select(
        F.inline(
            F.array(
                F.struct(F.lit("missing_request_id").alias("metric"), ratio("missing_id", "silver_rows").alias("value"), F.lit(0.001).alias("threshold")),
                F.struct(F.lit("missing_created_at").alias("metric"), ratio("missing_created", "silver_rows").alias("value"), F.lit(0.001).alias("threshold")),
                F.struct(F.lit("malformed_payload").alias("metric"), ratio("bad", "dedup_rows").alias("value"), F.lit(0.001).alias("threshold")),
            )
        )
    )
    dup_row = dup.select(F.lit("duplicate_versions").alias("metric"), F.col("v").alias("value"), F.lit(0.5).alias("threshold"))
    out = base.unionByName(dup_row)
    return out.withColumn("passed", F.col("value") <= F.col("threshold"))



# -- generic checks ------------------------------------------------------------------


def _missing(c: str, blank: str) -> Column:
    col = F.col(c)
    if blank == "null":
        return col.isNull()
    if blank == "empty":
        return col.isNull() | (col.cast("string") == F.lit(""))
    if blank == "trim":
        return col.isNull() | (trim_unicode(col.cast("string")) == F.lit(""))
    raise ValueError(f"blank must be 'null', 'empty' or 'trim', not {blank!r}")


def null_counts(df: DataFrame, fields: list[str], blank: str = "empty") -> DataFrame:
    """(field, missing_rows) per field in one pass; a field the frame lacks is missing in every row."""
    present = set(df.columns)
    if not fields:
        return df.sparkSession.createDataFrame([], "field string, missing_rows bigint")
    aggs = [
        (F.count_if(_missing(f, blank)) if f in present else F.count(F.lit(1))).alias(f"m{i}") for i, f in enumerate(fields)
    ]
    one = df.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"m{i}").cast("long").alias("missing_rows")) for i, f in enumerate(fields)])
    return one.select(F.inline(stacked))


def unexpected_values(df: DataFrame, col: str, allowed: tuple[str, ...]) -> DataFrame:
    """Distinct non-blank values of ``col`` outside ``allowed``, sorted."""
    values = df.select(trim_unicode(F.col(col)).alias(col)).filter(F.col(col).isNotNull() & (F.col(col) != F.lit("")))
    return values.filter(~F.col(col).isin(*allowed)).distinct().orderBy(col)


def negative_value_count(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is negative; nulls pass."""
    return df.agg(F.count_if(F.col(col) < 0).alias("negative_rows"))


def reconcile_pair(spark, expected: int, actual: int, tolerance: int = 0, name: str = "row_count") -> DataFrame:
    """One comparison of two counts with a signed delta and a tolerance in rows."""
    row = (name, expected, actual, actual - expected, tolerance, abs(actual - expected) <= tolerance)
    return spark.createDataFrame(
        [row],
        "comparison_name string, expected_count bigint, actual_count bigint, delta bigint, tolerance bigint, within_tolerance boolean",
    )


def dimension_key_uniqueness(dims: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Per dimension, how many business keys (first key column not null) occur more than once."""
    parts = []
    for name, (dim, keys) in dims.items():
        repeated = dim.filter(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(repeated.agg(F.count_if(F.col("_n") > 1).alias("repeated_keys")).select(F.lit(name).alias("dimension"), "repeated_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_exceptions(silver: DataFrame, raw_bronze: DataFrame) -> DataFrame:
    """One row per silver row and gate check that it fails, for repair.

    ``source_value`` is the field behind the check as the source wrote it;
    ``file_paths`` lists every file that delivered the record.
    """
    checks = {
        "missing_request_id": (F.col("request_id").isNull(), "unique_key"),
        "missing_created_at": (F.col("created_at").isNull(), "created_date"),
        "unexpected_borough": (F.col("borough").isNotNull() & ~F.col("borough").isin(*EXPECTED_BOROUGHS), "borough"),
    }
    failed = F.filter(F.array(*[F.when(bad, F.lit(name)) for name, (bad, _) in checks.items()]), lambda c: c.isNotNull())
    rows = silver.select("record_hash", "request_id", F.explode(failed).alias("check"))
    delivered = raw_bronze.join(rows.select("record_hash").distinct(), "record_hash", "left_semi").groupBy("record_hash").agg(
        F.any_value("raw_payload").alias("raw_payload"), F.any_value("record_kind").alias("record_kind"), F.array_sort(F.collect_set("file_path")).alias("file_paths")
    )
    value = F.coalesce(*[F.when(F.col("check") == name, payload_field(field)) for name, (_, field) in checks.items()])
    return rows.join(delivered, "record_hash", "left").select("record_hash", "check", "request_id", value.alias("source_value"), "file_paths")
