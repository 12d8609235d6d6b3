"""Parsing of raw upload lines on small hand-made files with odd lines."""

from __future__ import annotations

from oenoml.sources import uploads

HEADER = ";".join(f'"""{n}"""' for n in [
    "fixed acidity", "volatile acidity", "citric acid", "residual sugar", "chlorides",
    "free sulfur dioxide", "total sulfur dioxide", "density", "pH", "sulphates", "alcohol",
    "quality"])
# The same columns with alcohol first, single quotes and no quality column.
REORDERED = ";".join(f'"{n}"' for n in [
    "alcohol", "fixed acidity", "volatile acidity", "citric acid", "residual sugar", "chlorides",
    "free sulfur dioxide", "total sulfur dioxide", "density", "pH", "sulphates"])
GOOD = "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5"

# Made-up upload lines for the test, covering every quarantine rule.
LINES = [
    ("uploads/training/a.csv", 1, HEADER),
    ("uploads/training/a.csv", 2, GOOD),
    ("uploads/training/a.csv", 2, GOOD),                       # delivered twice
    ("uploads/training/a.csv", 3, "7,4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5"),
    ("uploads/training/a.csv", 4, "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4"),
    ("uploads/training/a.csv", 5, "7.4;NA;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5"),
    ("uploads/training/a.csv", 6, "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5.5"),
    ("uploads/training/a.csv", 7, ""),
    ("uploads/training/a.csv", 8, " 7.4 ;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56; 9.4;+6"),
    ("uploads/test/b.csv", 1, REORDERED),
    ("uploads/test/b.csv", 2, "9.4;7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56"),
    ("uploads/validation/c.csv", 2, GOOD),                     # no header line
    ("uploads/validation/d.csv", 1, '"fixed acidity";"quality"'),
    ("uploads/validation/d.csv", 2, "7.4;5"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_good_lines_parse_by_header_name(spark):
    rows = {(r.file_name, r.line_no): r for r in uploads.parse_uploads(_lines(spark)).collect()}
    assert set(rows) == {("uploads/training/a.csv", 2), ("uploads/training/a.csv", 8),
                         ("uploads/test/b.csv", 2)}
    a = rows[("uploads/training/a.csv", 2)]
    assert (a.dataset, a.fixed_acidity, a.alcohol, a.quality) == ("training", 7.4, 9.4, 5)
    assert rows[("uploads/training/a.csv", 8)].quality == 6
    b = rows[("uploads/test/b.csv", 2)]
    assert (b.dataset, b.fixed_acidity, b.alcohol, b.quality) == ("test", 7.4, 9.4, None)


def test_bad_lines_get_the_first_rule_they_break(spark):
    got = {(r.file_name, r.line_no): r.reason for r in uploads.quarantine(_lines(spark)).collect()}
    assert got == {
        ("uploads/training/a.csv", 3): "not_numeric",
        ("uploads/training/a.csv", 4): "field_count",
        ("uploads/training/a.csv", 5): "not_numeric",
        ("uploads/training/a.csv", 6): "bad_quality",
        ("uploads/validation/c.csv", 2): "bad_header",
        ("uploads/validation/d.csv", 2): "bad_header",
    }


def test_good_and_bad_cover_every_non_empty_data_line_once(spark):
    c = uploads.classify_lines(_lines(spark)).collect()
    keys = [(r.file_name, r.line_no) for r in c]
    assert len(keys) == len(set(keys)) == 9


def test_scan_infers_types_like_a_delimited_read(spark):
    scan = {(r.file_name, r.position): r for r in uploads.scan_types(_lines(spark)).collect()}
    fa = scan[("uploads/training/a.csv", 1)]
    assert fa.raw_name == '"""fixed acidity"""' and fa.inferred_type == "string"
    assert scan[("uploads/training/a.csv", 3)].inferred_type == "int"
    assert scan[("uploads/training/a.csv", 2)].inferred_type == "string"
    assert scan[("uploads/training/a.csv", 12)].null_count == 1
    assert scan[("uploads/validation/d.csv", 2)].inferred_type == "int"


def test_header_cleaning_removes_only_quotes(spark):
    got = {r.clean_name for r in uploads.header_positions(_lines(spark)).collect()}
    assert {"pH", "fixed acidity", "quality"} <= got
    assert all('"' not in n for n in got)


def test_a_field_that_ends_in_a_line_break_is_bad(spark):
    lines = [("uploads/training/a.csv", 1, HEADER), ("uploads/training/a.csv", 2, GOOD + "\r")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    assert [r.reason for r in uploads.quarantine(df).collect()] == ["bad_quality"]
    assert uploads.scan_types(df).where("position = 12").first().inferred_type == "string"


def test_an_earlier_result_survives_another_run(spark, sf0001):
    from oenoml.plans import uploads as plans
    first = plans.csv_ingest(spark, sf0001)
    rows = plans.prepare_table(spark, sf0001)
    plans.csv_ingest(spark, sf0001)
    assert first.count() == rows.count() > 0
