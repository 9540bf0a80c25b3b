"""JSON record arrays: validating and exploding payload columns, and encoding rows as
payloads.

Payload text is parsed once into Spark's VARIANT type, so the validation rules run as
built-in expressions: a payload is valid when it is a JSON array of objects whose key
field is a JSON integer and whose value fields are JSON numbers, null or absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import positions

NULL_PAYLOAD = "null_payload"
NOT_JSON = "not_json"
NOT_ARRAY = "not_array"
BAD_RECORD = "bad_record"

_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMBER_OR_NULL_TYPE = r"^(VOID|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _path(field: str) -> str:
    return "$['" + field.replace("'", "\\'") + "']"


def _type_of(element: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(element, _path(field), "variant"))


def record_is_valid(element: Column, key: str, values: Sequence[str]) -> Column:
    """True when ``element`` is an object with an integer ``key`` (fitting 64 bits) and
    every field of ``values`` a number, null or absent. Other fields are ignored."""
    ok = F.schema_of_variant(element).startswith("OBJECT")
    ok = ok & F.coalesce(_type_of(element, key).rlike(_INTEGER_TYPE), F.lit(False))
    ok = ok & F.try_variant_get(element, _path(key), "bigint").isNotNull()
    for f in values:
        # The type stands here once: inside a lambda each mention of it is computed again.
        ok = ok & F.coalesce(_type_of(element, f).rlike(_NUMBER_OR_NULL_TYPE), F.lit(True))
    return F.coalesce(ok, F.lit(False))


def _computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    The optimizer copies the expression of an ordinary column into every place that uses it,
    filters included. It does not do so with the output of a generator, here one that gives
    one row for each row."""
    return df.select("*", F.stack(F.lit(1), *columns.values()).alias(*columns))


def with_payload_check(df: DataFrame, payload: str, key: str, values: Sequence[str]) -> DataFrame:
    """Add ``_records`` (the parsed array, null when unusable) and ``reason``: null for a
    valid payload, else the first of 'null_payload', 'not_json', 'not_array',
    'bad_record' that applies.

    The parser stops after the first value of a text. So the payload is parsed as the only
    element of an array and as the only field of an object: text after its value spoils one
    or the other. Each payload is parsed these two times. Where a record repeats a key, the
    last one counts if the session sets ``spark.sql.variant.allowDuplicateKeys``, as
    ``build_session`` does; otherwise the payload is not JSON."""
    array = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    parsed = _computed(df, _all=F.try_variant_get(array, "$", "array<variant>"), _whole=field.isNotNull())
    value = F.when((F.size("_all") == 1) & F.col("_whole"), F.get("_all", F.lit(0)))
    parsed = _computed(parsed, _value=value, _records=F.try_variant_get(value, "$", "array<variant>"))
    bad = F.exists(F.col("_records"), lambda e: ~record_is_valid(e, key, values))
    reason = (F.when(F.col(payload).isNull(), F.lit(NULL_PAYLOAD))
              .when(F.col("_value").isNull(), F.lit(NOT_JSON))
              .when(F.col("_records").isNull(), F.lit(NOT_ARRAY))
              .when(bad, F.lit(BAD_RECORD)))
    return _computed(parsed, reason=reason).drop("_all", "_whole", "_value")


def explode_records(checked: DataFrame, ids: Sequence[str], key: str, values: Sequence[str],
                    key_type: str = "bigint", value_type: str = "double") -> DataFrame:
    """One row per record of each valid payload: ``record_index`` (0-based), the key and
    the value fields; absent or null fields give null."""
    valid = checked.filter(F.col("reason").isNull())
    rows = valid.select(*ids, F.posexplode("_records").alias("record_index", "_e"))
    return rows.select(*ids, F.col("record_index").cast("int"),
                       F.variant_get("_e", _path(key), key_type).alias(key),
                       *[F.variant_get("_e", _path(f), value_type).alias(f) for f in values])


def encode_record_batches(rows: DataFrame, order: str, batch_size: int = 1000,
                          columns: Sequence[str] | None = None) -> DataFrame:
    """Cut ``rows`` in ascending ``order`` into consecutive batches of ``batch_size`` and
    encode each batch as a JSON array of objects, in order: (batch_no, n_records, payload).

    Positions are distributed ranks, and a batch never holds more than ``batch_size``
    records, so no task gathers more than one bounded batch. NaN becomes JSON null.
    """
    columns = list(columns or rows.columns)
    types = dict(rows.dtypes)
    clean = [F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c)).alias(c)
             if types[c] in ("double", "float") else F.col(c) for c in columns]
    ranked = positions(rows.select(*clean), [order], position_col="_pos")
    batched = ranked.withColumn("batch_no", F.floor((F.col("_pos") - 1) / batch_size).cast("long"))
    grouped = batched.groupBy("batch_no").agg(
        F.sort_array(F.collect_list(F.struct("_pos", F.struct(*columns).alias("r")))).alias("_b"))
    return grouped.select(
        "batch_no", F.size("_b").cast("int").alias("n_records"),
        F.to_json(F.transform("_b", lambda x: x["r"]), {"ignoreNullFields": "false"})
        .alias("payload"))
