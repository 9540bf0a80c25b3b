"""Dimension joins with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table that is shipped whole to every task, in rows and in bytes of its JSON text.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20
# A table whose files are at most this large is small enough without counting it.
_SMALL_FILES = 64 << 10


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it is known to have at most ``max_rows`` rows and
    ``max_bytes`` bytes; a larger table is returned unmarked and joins by shuffling.

    One job counts them, except where the planner already knows the table to be tiny."""
    if int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= _SMALL_FILES:
        return F.broadcast(df)
    sizes = df.limit(max_rows + 1).select(F.length(F.to_json(F.struct("*"))).alias("_bytes"))
    n_rows, n_bytes = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("_bytes"), F.lit(0))).first()
    return F.broadcast(df) if n_rows <= max_rows and n_bytes <= max_bytes else df


def encode_dimension(fact: DataFrame, column: str, dim: DataFrame, dim_name: str,
                     dim_id: str, id_col: str) -> DataFrame:
    """Add ``id_col``: the ``dim_id`` of the dimension row whose ``dim_name`` equals
    ``fact[column]`` exactly (case, blanks and accents count). Unmatched and null names get
    null; no fact row is dropped or repeated, even if the dimension repeats a name."""
    names = dim.groupBy(F.col(dim_name).alias("_dim_name")).agg(F.min(dim_id).alias(id_col))
    names = bounded_broadcast(names)
    joined = fact.join(names, fact[column] == names["_dim_name"], "left")
    return joined.drop("_dim_name")


def join_dimension(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Many-to-one inner join of facts to a dimension; the dimension is broadcast when its
    size allows."""
    small = bounded_broadcast(dim)
    return fact.join(small, fact[fact_key] == small[dim_key], "inner")
