"""Queries over raw upload lines (``csv_lines``).

The uploads are ';'-separated files stored one line per row.  These queries
parse them by header name, quarantine bad lines, and profile headers and
files; see ``oenoml.sources.uploads`` for the parsing rules.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.functions.columns import FEATURES, LABEL
from oenoml.sources import uploads
from oenoml.sources.tables import output_path, publish, read_table

TRAINING_FOLDERS = ("uploads/training/", "uploads/validation/")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every good upload data line, written to the typed table;
    bad lines go to the quarantine table.  Both are replaced on a re-run, so
    running twice over the same files changes nothing."""
    classified = uploads.classify_lines(lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish(classified.where(F.col("reason").isNotNull())
                .select("file_name", "line_no", "reason", "line"),
                output_path(spark, data_dir, "upload_quarantine"))
        return publish(classified.where(F.col("reason").isNull())
                       .select("file_name", "line_no", "dataset", *FEATURES, LABEL),
                       output_path(spark, data_dir, "upload_rows"))
    finally:
        classified.unpersist()


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad upload data line with the first rule it breaks."""
    return uploads.quarantine(lines(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type and null count of every upload file column."""
    return uploads.scan_types(lines(spark, data_dir))


def clean_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned (quotes removed) header names of every upload file."""
    return uploads.header_positions(uploads.distinct_lines(lines(spark, data_dir)))


def csv_header_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned header layouts and how many files use each."""
    return uploads.header_layouts(lines(spark, data_dir))


def csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload file: data set, header shape and line counts."""
    return uploads.file_summary(lines(spark, data_dir))


def prepare_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good upload lines as a feature array in model order plus the label."""
    rows = uploads.parse_uploads(lines(spark, data_dir))
    return rows.select("file_name", "line_no", F.array(*[F.col(c) for c in FEATURES]).alias("features"),
                       F.col(LABEL).alias("label"))


def load_files(spark: SparkSession, data_dir: str, files: list[str]) -> DataFrame:
    """Good lines of the named files, parsed by column name; fails naming
    any file that has no line at all."""
    raw = lines(spark, data_dir)
    present = {r["file_name"] for r in raw.where(F.col("file_name").isin(*files))
               .select("file_name").distinct().collect()}
    missing = [f for f in files if f not in present]
    if missing:
        raise FileNotFoundError(f"upload file(s) not found: {', '.join(missing)}")
    return uploads.parse_uploads(raw.where(F.col("file_name").isin(*files)))


def _first_file(spark: SparkSession, data_dir: str, folder: str) -> str | None:
    row = (lines(spark, data_dir).where(F.col("file_name").startswith(folder))
           .agg(F.min("file_name")).first())
    return row[0] if row else None


def multi_file_load(spark: SparkSession, data_dir: str, train_file: str | None = None,
                    val_file: str | None = None) -> DataFrame:
    """One training and one validation file as a single typed table, stacked
    by column name.  By default the first file of each folder."""
    train_file = train_file or _first_file(spark, data_dir, "uploads/training/")
    val_file = val_file or _first_file(spark, data_dir, "uploads/validation/")
    if train_file is None or val_file is None:
        raise FileNotFoundError("no training or no validation upload file")
    rows = load_files(spark, data_dir, [train_file, val_file])
    return rows.select("file_name", "line_no", *FEATURES, LABEL)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation rows of the lab table stacked, by column name,
    with the parsed upload rows of the same sets; nothing removed."""
    lab = read_table(spark, data_dir, "wine_samples").where(
        F.col("dataset").isin("training", "validation")).select(
        F.lit("samples").alias("origin"), "dataset", *FEATURES, LABEL)
    up = uploads.parse_uploads(lines(spark, data_dir)).where(F.col("dataset").isin("training", "validation")).select(
        F.lit("uploads").alias("origin"), "dataset", *FEATURES, LABEL)
    return lab.unionByName(up)


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad upload data lines per data set and reason, with how many files
    they come from, to watch the quality of uploads."""
    bad = uploads.quarantine(lines(spark, data_dir))
    return bad.groupBy(uploads.dataset_of(F.col("file_name")).alias("dataset"), "reason").agg(
        F.count("*").alias("lines"), F.countDistinct("file_name").alias("files"))
