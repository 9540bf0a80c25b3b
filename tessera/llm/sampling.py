"""Bounded samples of labelled rows, for fitting models in the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def sample_by_label(rows: DataFrame, per_label: int) -> list[Row]:
    """At most `per_label` different rows of each label: those with the smallest `key`.

    rows have the columns key, a 64-bit hash, and label, never null, among others. A first
    pass counts the labels. That gives each one a bound which only about twice as many keys
    as are needed lie below, so that no more rows than these reach the driver."""
    counts = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}  # one row per label
    if not counts:
        return []
    share = {label: min(1.0, (2 * per_label + 20) / n) for label, n in counts.items()}
    bounds = F.create_map(*[F.lit(part) for label, s in share.items()
                            for part in (label, min(2**63 - 1, int(-(2**63) + s * 2**64)))])
    taken, found = dict.fromkeys(counts, 0), []
    for row in sorted(rows.filter(F.col("key") <= bounds[F.col("label")]).distinct().collect(), key=lambda r: (r.key, str(r))):
        if taken[row.label] < per_label:
            taken[row.label] += 1
            found.append(row)
    return found
