"""Parse raw lines of uploaded ';'-separated files.

Each row of the input is one line: ``file_name``, ``line_no`` (1-based) and
``line``.  Line 1 of a file is its header.  Columns are matched to the lab
table by header name, never by position, so files that list their columns in
another order parse the same.  Every step is a built-in expression; the
header is joined to the data lines on ``file_name``, and files are small, so
no key can grow hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oenoml.functions.columns import FEATURES, HEADER_NAMES, LABEL, clean_name, header_to_column

# A plain decimal number and a plain integer, as the uploads must hold them.
# They end with \z, since $ would let a final line break pass.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Quarantine reasons, in the order they are tested.
BAD_HEADER, FIELD_COUNT, NOT_NUMERIC, BAD_QUALITY = (
    "bad_header", "field_count", "not_numeric", "bad_quality")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines delivered twice (same file and number) count once.

    De-duplication aggregates map-side before its shuffle; the header side
    of the later join on ``file_name`` is one row per file, which adaptive
    execution broadcasts, so the data lines are shuffled once."""
    return lines.dropDuplicates(["file_name", "line_no"])


def dataset_of(file_name: Column) -> Column:
    """The data set named by the folder after 'uploads/'."""
    return F.nullif(F.regexp_extract(file_name, r"uploads/([^/]+)/", 1), F.lit(""))


def _equals(value: str):
    return lambda x: x == F.lit(value)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file with a header: raw names, mapped column names, the
    field count and the 1-based position of each feature and of quality
    (0 when absent)."""
    h = (lines.where(F.col("line_no") == 1)
         .select("file_name", F.split(F.col("line"), ";", -1).alias("raw_names")))
    mapped = F.transform(F.col("raw_names"), header_to_column)
    h = h.withColumn("names", mapped)
    ok = None
    for name in FEATURES:
        once = F.size(F.filter(F.col("names"), _equals(name))) == 1
        ok = once if ok is None else ok & once
    cols = [F.col("file_name"), F.col("raw_names"), F.col("names"),
            F.size("raw_names").alias("n_fields"), ok.alias("header_ok"),
            F.array_position(F.col("names"), F.lit(LABEL)).cast("int").alias("pos_quality")]
    cols += [F.array_position(F.col("names"), F.lit(n)).cast("int").alias(f"pos_{n}") for n in FEATURES]
    return h.select(*cols)


def header_positions(lines: DataFrame) -> DataFrame:
    """One row per file and header position: raw and cleaned names."""
    h = lines.where(F.col("line_no") == 1).select(
        "file_name", F.posexplode(F.split(F.col("line"), ";", -1)).alias("pos", "raw_name"))
    return h.select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                    clean_name(F.col("raw_name")).alias("clean_name"))


def _field(pos: str) -> Column:
    p = F.col(pos)
    return F.when(p > 0, F.try_element_at(F.col("fields"), p))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its typed values and, when it cannot be
    used, the first rule it breaks (``reason``; null for a good line)."""
    lines = distinct_lines(lines)
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(headers(lines), "file_name", "left")
    joined = joined.withColumn("fields", F.transform(F.split(F.col("line"), ";", -1), lambda x: F.trim(x)))
    numeric = None
    for name in FEATURES:
        ok = F.coalesce(_field(f"pos_{name}").rlike(NUMBER_PATTERN), F.lit(False))
        numeric = ok if numeric is None else numeric & ok
    q_text = _field("pos_quality")
    quality_ok = (F.col("pos_quality") == 0) | (
        q_text.rlike(INTEGER_PATTERN) & q_text.try_cast("int").isNotNull())
    reason = (F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit(BAD_HEADER))
              .when(F.size("fields") != F.col("n_fields"), F.lit(FIELD_COUNT))
              .when(~numeric, F.lit(NOT_NUMERIC))
              .when(~F.coalesce(quality_ok, F.lit(False)), F.lit(BAD_QUALITY)))
    values = [_field(f"pos_{n}").try_cast("double").alias(n) for n in FEATURES]
    return joined.select(
        "file_name", "line_no", "line", dataset_of(F.col("file_name")).alias("dataset"),
        *values, q_text.try_cast("int").alias(LABEL), reason.alias("reason"))


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Typed rows of the good data lines: file_name, line_no, dataset, the
    eleven features as doubles and quality (null when the file has none)."""
    c = classify_lines(lines)
    return c.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "dataset", *FEATURES, LABEL)


def quarantine(lines: DataFrame) -> DataFrame:
    """Bad data lines with the first rule each breaks."""
    c = classify_lines(lines)
    return c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def scan_types(lines: DataFrame) -> DataFrame:
    """What a plain delimited read with type inference would infer for each
    header position: 'int', 'double' or 'string', and the null count.

    Data lines are split without trimming; missing trailing fields and empty
    fields are null.
    """
    lines = distinct_lines(lines)
    pos = header_positions(lines)
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", F.split(F.col("line"), ";", -1).alias("fields"))
    cells = data.join(pos.select("file_name", "position"), "file_name").select(
        "file_name", "position",
        F.nullif(F.try_element_at(F.col("fields"), F.col("position")), F.lit("")).alias("v"))
    is_int = F.col("v").rlike(INTEGER_PATTERN) & F.col("v").try_cast("int").isNotNull()
    is_num = F.col("v").rlike(NUMBER_PATTERN)
    stats = cells.groupBy("file_name", "position").agg(
        F.count(F.when(F.col("v").isNull(), 1)).alias("null_count"),
        F.count("v").alias("values"),
        F.count(F.when(F.col("v").isNotNull() & ~is_int, 1)).alias("not_int"),
        F.count(F.when(F.col("v").isNotNull() & ~is_num, 1)).alias("not_num"))
    out = pos.join(stats, ["file_name", "position"], "left")
    inferred = (F.when(F.coalesce(F.col("values"), F.lit(0)) == 0, F.lit("string"))
                .when(F.col("not_int") == 0, F.lit("int"))
                .when(F.col("not_num") == 0, F.lit("double"))
                .otherwise(F.lit("string")))
    return out.select("file_name", "position", "raw_name", inferred.alias("inferred_type"),
                      F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"))


def header_layouts(lines: DataFrame) -> DataFrame:
    """Distinct cleaned header layouts and how many files use each."""
    h = distinct_lines(lines).where(F.col("line_no") == 1)
    layout = F.array_join(F.transform(F.split(F.col("line"), ";", -1), clean_name), ";")
    return h.groupBy(layout.alias("layout")).agg(F.count("*").alias("files"))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: data set, header shape and counts of good, bad and empty lines."""
    lines = distinct_lines(lines)
    canonical = HEADER_NAMES
    h = headers(lines).select(
        "file_name", F.col("n_fields").alias("columns"),
        (F.col("pos_quality") > 0).alias("has_quality"),
        F.transform(F.col("raw_names"), clean_name).alias("clean"))
    expected = F.when(F.col("has_quality"), F.array(*[F.lit(n) for n in canonical + [LABEL]])) \
        .otherwise(F.array(*[F.lit(n) for n in canonical]))
    h = h.withColumn("reordered", F.col("clean") != expected).drop("clean")
    c = classify_lines(lines).groupBy("file_name").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("good_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad_lines"))
    empty = lines.groupBy("file_name").agg(
        F.count(F.when((F.col("line_no") > 1) & (F.col("line") == ""), 1)).alias("empty_lines"))
    out = empty.join(h, "file_name", "left").join(c, "file_name", "left")
    return out.select(
        "file_name", dataset_of(F.col("file_name")).alias("dataset"),
        F.col("columns").cast("int").alias("columns"), "has_quality", "reordered",
        F.coalesce("good_lines", F.lit(0)).cast("bigint").alias("good_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        F.col("empty_lines").cast("bigint").alias("empty_lines"))
