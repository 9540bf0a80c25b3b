"""CSV exports: lossless writing and reading with a declared schema, and positional
ingestion of exports whose nulls are spelled as tokens."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.sources.tables import path_exists

# Marker for a quoted empty field while reading; it is turned back into '' afterwards so
# that empty strings and nulls (unquoted empty fields) stay distinct.
_EMPTY = "\u0000␀empty␀\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Texts that the acquisition export uses for a missing value.
MISSING_TOKENS = ("", "NA", "NaN", "null")


def _options() -> dict[str, str]:
    return {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT,
            "nanValue": "NaN", "encoding": "UTF-8"}


def write_csv(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header into ``folder``, which must not exist yet
    unless ``mode`` says otherwise.

    Fields are quoted when needed with quotes doubled, blanks are never trimmed, an
    empty string is written as ``""`` and a null as nothing, timestamps keep
    microseconds and NaN is written as ``NaN``.
    """
    df.write.mode(mode).options(**_options()).option("emptyValue", '""').csv(folder)


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """The CSV files of ``folder``; raises ``FileNotFoundError`` when there is none."""
    files = []
    if path_exists(spark, folder):
        found = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
        files = [unquote(file) for file in found.select("path").inputFiles()]
    if not files:
        raise FileNotFoundError(f"no CSV file in {folder}")
    return files


def first_lines(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """The first line of each file ('' if it is empty), without reading the rest."""
    java, hadoop = spark._jvm.java.io, spark._jsc.hadoopConfiguration()

    def first_line(file: str) -> str:
        path = spark._jvm.org.apache.hadoop.fs.Path(file)
        opened = path.getFileSystem(hadoop).open(path)
        try:
            return java.BufferedReader(java.InputStreamReader(opened, "UTF-8")).readLine() or ""
        finally:
            opened.close()

    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(first_line, files))


def read_csv(spark: SparkSession, folder: str, schema: StructType,
             multi_line: bool = True) -> DataFrame:
    """Read every CSV file of ``folder`` with a declared schema (fields bind by position).

    Fails with ``FileNotFoundError`` when the folder holds no CSV file. Quoted fields may
    span lines, which makes each file one task; ``multi_line=False`` lets Spark split
    large files whose fields hold no line breaks.
    """
    csv_files(spark, folder)
    text_fields = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    df = spark.read.schema(schema).options(**_options()).option("emptyValue", _EMPTY) \
        .option("multiLine", str(multi_line).lower()) \
        .option("pathGlobFilter", "*.csv").option("mode", "FAILFAST").csv(folder)
    return df.select(*[F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if f.name in text_fields else F.col(f.name) for f in schema.fields])


def scan_csv(spark: SparkSession, folder: str, schema: StructType | str | None = None) -> DataFrame:
    """Read every CSV file of ``folder`` with a header line: with a declared schema when
    given (see ``read_csv``), else with inferred column types, for exploration."""
    if schema is not None:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return read_csv(spark, folder, schema)
    csv_files(spark, folder)
    return spark.read.options(**_options()).option("inferSchema", "true") \
        .option("pathGlobFilter", "*.csv").csv(folder)


def read_csv_text(spark: SparkSession, folder: str, names: Sequence[str],
                  multi_line: bool = True) -> DataFrame:
    """Read every CSV file of ``folder`` as text, binding fields to ``names`` by position
    and ignoring the header's own names. Blanks are kept; quoted empty fields read as ''."""
    csv_files(spark, folder)
    schema = StructType([StructField(n, StringType(), True) for n in names])
    opts = _options()
    df = spark.read.schema(schema).options(**opts).option("enforceSchema", "true") \
        .option("multiLine", str(multi_line).lower()) \
        .option("emptyValue", _EMPTY).option("pathGlobFilter", "*.csv").csv(folder)
    return df.select(*[F.when(F.col(n) == _EMPTY, F.lit("")).otherwise(F.col(n)).alias(n)
                       for n in names])


def null_tokens(c: str, tokens: Sequence[str] = MISSING_TOKENS) -> F.Column:
    """The text, or null when it is exactly one of ``tokens``."""
    return F.when(F.col(c).isin(*tokens), F.lit(None)).otherwise(F.col(c))


def integral_long(text: F.Column) -> F.Column:
    """Text to a 64-bit integer when it denotes an integral number ('2654' or '2654.0');
    null otherwise."""
    dec = F.trim(text).try_cast("decimal(38,18)")
    return F.when(dec == F.floor(dec), dec.try_cast("long"))
