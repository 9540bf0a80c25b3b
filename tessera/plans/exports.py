"""Loading CSV exports: acquisitions, posts and labelled samples.

Every load reads all CSV files of a folder, writes what it accepts as a typed table and the
records it rejects, with the reason, as another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parse_timestamp
from tessera.plans.channels import read_acquisitions_csv
from tessera.plans.classifier import FEATURES, KEY, LABEL
from tessera.plans.posts import POST_COLUMNS, load_posts
from tessera.plans.tables_io import replace_table, replace_with_rejects, table_at
from tessera.sources.csv import TIMESTAMP_FORMAT, csv_files, first_lines, integral_long, null_tokens, read_csv_text

POST_TEXTS = ["description", "publish_time", "permalink", "post_type", "data_comment", "date"]
SAMPLE_COLUMNS = [KEY, *FEATURES, LABEL]
NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"
NOT_A_VALUE = "not_a_value"


def decimal_number(text: Column) -> Column:
    """Text to a double when it is a plain or scientific decimal number; null otherwise."""
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))


def _bad_columns(values: dict[str, Column], prefix: str = "") -> Column:
    """Names of the columns that hold a text which is no value of their type."""
    return F.filter(F.array(*[F.when(F.col(c).isNotNull() & value.isNull(), F.lit(prefix + c))
                              for c, value in values.items()]), lambda c: c.isNotNull())


def load_acquisitions_export(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """All records of an acquisition export; values that are not of their column's type are
    null there and listed in ``acquisition_violations``."""
    rows, violations = read_acquisitions_csv(spark, folder)
    replace_table(violations, table_at(output_dir, "acquisition_violations"))
    return replace_table(rows, table_at(output_dir, "acquisition"))


def load_post_export(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """The typed post table from an export with fields in the order of the post columns.

    As ``load_posts``; a latest snapshot with other text in a number column is rejected too.
    Records without a valid post id or collection time belong to no post and go to
    ``post_unkeyed``.
    """
    text = read_csv_text(spark, folder, POST_COLUMNS)
    text = text.select(*[null_tokens(c).alias(c) for c in POST_COLUMNS])
    typed = {c: integral_long(F.col(c)) for c in POST_COLUMNS if c not in [*POST_TEXTS, "collected_at"]}
    typed["collected_at"] = parse_timestamp("collected_at", (TIMESTAMP_FORMAT, "yyyy-MM-dd HH:mm:ss"))
    rows = text.select(*[typed.get(c, F.col(c)).alias(c) for c in POST_COLUMNS],
                       _bad_columns(typed, f"{NOT_A_VALUE}:").alias("failed"))
    keyed = F.col("post_id").isNotNull() & F.col("collected_at").isNotNull()
    loaded, _ = load_posts(rows.filter(keyed), output_dir, failed="failed")
    replace_table(rows.filter(~keyed), table_at(output_dir, "post_unkeyed"))
    return loaded


def _files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The files of each order of columns, from their header lines; blanks in names become
    underscores."""
    files, found = csv_files(spark, folder), {}
    for file, line in zip(files, first_lines(spark, files)):
        names = tuple(line.replace('"', "").replace(" ", "_").split(","))
        if sorted(names) != sorted(SAMPLE_COLUMNS):
            raise ValueError(f"{file} lacks a header line with the columns of labelled samples")
        found.setdefault(names, []).append(file)
    return found


def load_samples_export(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Labelled samples from CSV files whose headers name the columns, in any order and with
    blanks. A record with a text that is no number is rejected whole."""
    text = None
    for names, files in _files_by_header(spark, folder).items():
        schema = ", ".join(f"`{c}` string" for c in names)
        part = spark.read.schema(schema).csv(files, header=True).select(SAMPLE_COLUMNS)
        text = part if text is None else text.unionByName(part)
    text = text.select(*[null_tokens(c).alias(c) for c in SAMPLE_COLUMNS])
    typed = {c: integral_long(F.col(c)) if c in (KEY, LABEL) else decimal_number(F.col(c)) for c in SAMPLE_COLUMNS}
    flagged = text.withColumn("bad_columns", _bad_columns(typed)).persist()  # read once for both tables
    good = flagged.filter(F.size("bad_columns") == 0).select(*[value.alias(c) for c, value in typed.items()])
    try:
        return replace_with_rejects(good, flagged.filter(F.size("bad_columns") > 0), output_dir, "sample")[0]
    finally:
        flagged.unpersist()
