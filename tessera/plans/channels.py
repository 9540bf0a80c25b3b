"""Customer acquisition channels: load customers, derive lifetime value and compare channels.

Inputs are the raw acquisition export (customer_id, channel, cost, conversion_rate,
revenue) and the channel dimension (channel_id, name). The channel text of the export
is matched to the dimension exactly; anything else is reported, not guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import lifetime_value as ltv_expr
from tessera.operators import constraints as C
from tessera.operators.dedup import duplicate_keys
from tessera.operators.distribution import box_stats, value_counts
from tessera.operators.joins import bounded_broadcast, encode_dimension
from tessera.operators.ranking import positions
from tessera.plans.tables_io import replace_table, replace_with_rejects, table_at
from tessera.sources.csv import integral_long, null_tokens, read_csv_text

ACQUISITION_COLUMNS = ["customer_id", "channel", "cost", "conversion_rate", "revenue"]
# The acquisition channels and their ids, as the channel dimension is seeded.
CHANNELS = [(1, "referral"), (2, "paid advertising"), (3, "email marketing"), (4, "social media")]
REQUIRED = ["channel", "cost", "conversion_rate", "revenue"]


def channel_dimension(spark) -> DataFrame:
    """The seeded channel dimension (channel_id, name), for exports that come without one."""
    return spark.createDataFrame(CHANNELS, "channel_id bigint, name string")


def channel_encode(acquisitions: DataFrame, channels: DataFrame) -> DataFrame:
    """Each acquisition row with the id of the channel whose name equals its text exactly."""
    coded = encode_dimension(acquisitions, "channel", channels, "name", "channel_id", "channel_id")
    return coded.select("customer_id", "channel", F.col("channel_id").cast("long"))


def lifetime_value(acquisitions: DataFrame) -> DataFrame:
    """Each acquisition row with ``(revenue - cost) * conversion_rate / cost``."""
    return acquisitions.select(
        "customer_id", "cost", "conversion_rate", "revenue",
        ltv_expr("revenue", "cost", "conversion_rate").alias("lifetime_value"))


def customer_violations(acquisitions: DataFrame, channels: DataFrame) -> DataFrame:
    """Every constraint the strict customer load checks: not-null fields, a unique
    customer id, at least two rows (enforced) and a known channel (reported only)."""
    return C.violations(acquisitions, "customer_id", not_null=REQUIRED,
                        foreign_keys={"channel": (channels, "name")})


def strict_customer_load(acquisitions: DataFrame, channels: DataFrame, path: str) -> DataFrame:
    """Write the customer table only when no enforced constraint is broken; otherwise
    raise and leave the previous table untouched."""
    C.assert_no_violations(customer_violations(acquisitions, channels), "customer")
    return replace_table(_typed_customers(acquisitions, channels), path)


def customer_duplicate_keys(acquisitions: DataFrame) -> DataFrame:
    """Customer ids in several rows, with the number of different rows among them."""
    return duplicate_keys(acquisitions.select(*ACQUISITION_COLUMNS), "customer_id")


def unknown_channel_report(acquisitions: DataFrame, channels: DataFrame) -> DataFrame:
    """Channel texts that match no dimension name, with their row and customer counts."""
    flagged = C.flag_unmatched(acquisitions, "channel", channels, "name", "_unknown")
    unknown = flagged.filter(F.col("_unknown"))
    per_customer = unknown.groupBy("channel", "customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_customer.groupBy("channel").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_customers"))


def _typed_customers(rows: DataFrame, channels: DataFrame) -> DataFrame:
    coded = encode_dimension(rows, "channel", channels, "name", "channel_id", "channel_id")
    return coded.select(
        "customer_id", "channel", F.col("channel_id").cast("long"), "cost", "conversion_rate",
        "revenue", ltv_expr("revenue", "cost", "conversion_rate").alias("lifetime_value"))


def load_customers(acquisitions: DataFrame, channels: DataFrame,
                   output_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the customer table, quarantining rows that break its constraints.

    Exact repeats count once. An id that still has two different rows is rejected with
    all of them (``primary_key``); a row with a null required field is rejected
    (``not_null``). Unknown channels load with a null channel id. With ``output_dir`` the
    loaded rows replace ``customer`` and the rejected rows go to ``customer_quarantine``;
    the load fails and writes nothing when fewer than two rows would load.

    Returns (loaded customers, quarantined rows).
    """
    distinct = acquisitions.select(*ACQUISITION_COLUMNS).dropDuplicates()
    per_key = distinct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.max(F.struct(*[c for c in ACQUISITION_COLUMNS if c != "customer_id"])).alias("_row"))
    single = per_key.filter(F.col("_versions") == 1).select(
        "customer_id", *[F.col(f"_row.{c}").alias(c) for c in REQUIRED])
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]),
                       lambda x: x.isNotNull())
    single = single.withColumn("_missing", missing)
    good = single.filter(F.size("_missing") == 0).drop("_missing")
    loaded = _typed_customers(good, channels)

    bad_single = single.filter(F.size("_missing") > 0).select(
        *ACQUISITION_COLUMNS, F.lit(C.NOT_NULL).alias("rule"),
        F.array_join("_missing", ",").alias("column_name"))
    conflicting = per_key.filter(F.col("_versions") > 1).select("customer_id")
    bad_keys = distinct.join(conflicting, "customer_id", "left_semi").select(
        *ACQUISITION_COLUMNS, F.lit(C.PRIMARY_KEY).alias("rule"),
        F.lit("customer_id").alias("column_name"))
    quarantine = bad_single.unionByName(bad_keys)

    if output_dir is not None:
        # Both outputs derive from the deduplicated rows; keep them while writing.
        distinct.persist()
        try:
            loaded, quarantine = replace_with_rejects(loaded, quarantine, output_dir, "customer",
                                                      C.at_least_two_rows)
        finally:
            distinct.unpersist()
    return loaded, quarantine


def customer_load(acquisitions: DataFrame, channels: DataFrame,
                  output_dir: str | None = None) -> DataFrame:
    """The loaded customer table (see ``load_customers``)."""
    return load_customers(acquisitions, channels, output_dir)[0]


def _report(customers: DataFrame, channels: DataFrame) -> DataFrame:
    known = customers.filter(F.col("channel_id").isNotNull())
    means = known.groupBy("channel_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_customers"),
        F.avg("cost").alias("mean_cost"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        F.avg("conversion_rate").alias("mean_conv_rate"),
        F.avg("lifetime_value").alias("mean_lifetime_value"))
    names = bounded_broadcast(channels.groupBy(F.col("channel_id").cast("long").alias("channel_id"))
                              .agg(F.min("name").alias("name")))
    named = means.join(names, "channel_id", "inner")
    ordered = named.withColumn("_neg_revenue", -F.col("mean_revenue")) \
        .withColumn("_neg_rate", -F.col("mean_conv_rate"))
    ranked = positions(ordered, ["mean_cost", "_neg_revenue", "_neg_rate", "channel_id"],
                       cast="int")
    return ranked.select("position", "channel_id", "name", "n_customers", "mean_cost",
                         "mean_revenue", "mean_conv_rate", "mean_lifetime_value")


def channel_value_report(acquisitions: DataFrame, channels: DataFrame,
                         output_dir: str | None = None) -> DataFrame:
    """Mean cost, revenue, conversion rate and lifetime value per channel.

    The whole job: load customers (quarantining bad rows), report channel names missing
    from the dimension, join the dimension (customers without a channel id drop out) and
    rank channels by mean cost ascending, then mean revenue and conversion rate
    descending. Lifetime value is averaged per customer, not derived from the averages.
    """
    customers, _ = load_customers(acquisitions, channels, output_dir)
    report = _report(customers, channels)
    if output_dir is not None:
        replace_table(unknown_channel_report(acquisitions, channels), table_at(output_dir, "unknown_channels"))
        report = replace_table(report, table_at(output_dir, "channel_report"))
    return report


def channel_ltv_box_stats(acquisitions: DataFrame, channels: DataFrame) -> DataFrame:
    """Quartiles, Tukey fences and outlier counts of lifetime value per channel."""
    customers = customer_load(acquisitions, channels)
    known = customers.filter(F.col("channel_id").isNotNull())
    counts = value_counts(known, ["channel_id"], "lifetime_value")
    stats = box_stats(counts, ["channel_id"], "lifetime_value", value_type="double", count_outliers=True)
    return stats.select("channel_id", F.col("n_rows").alias("n_customers"), "q1", "median", "q3",
                        "lower_fence", "upper_fence", "n_outliers")


def read_acquisitions_csv(spark, folder: str,
                          multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read every CSV file of an acquisition export, binding fields by position.

    Header names are ignored. The texts '', 'NA', 'NaN' and 'null' read as null in every
    column; other text, blanks included, is kept. Integral decimals such as '2654.0' read
    as integers. Returns (rows, violations); a violation is a record whose customer_id,
    cost, conversion_rate or revenue text is present but not a valid value of its type
    (a revenue must be integral), reported with the column name. ``multi_line=False``
    lets Spark split large files when no field holds a line break.
    """
    text = read_csv_text(spark, folder, ACQUISITION_COLUMNS, multi_line=multi_line)
    raw = text.select(*[null_tokens(c).alias(c) for c in ACQUISITION_COLUMNS])
    typed = raw.select(
        integral_long(F.col("customer_id")).alias("customer_id"), "channel",
        F.trim("cost").try_cast("double").alias("cost"),
        F.trim("conversion_rate").try_cast("double").alias("conversion_rate"),
        integral_long(F.col("revenue")).alias("revenue"),
        *[F.col(c).alias(f"_raw_{c}") for c in ACQUISITION_COLUMNS])
    checks = [F.when(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull(), F.lit(c))
              for c in ("customer_id", "cost", "conversion_rate", "revenue")]
    flagged = typed.withColumn("_bad", F.filter(F.array(*checks), lambda x: x.isNotNull()))
    violations = flagged.filter(F.size("_bad") > 0).select(
        F.col("_raw_customer_id").alias("customer_id_text"),
        F.explode("_bad").alias("column_name"),
        F.lit("not_a_value").alias("rule"))
    rows = flagged.select(*ACQUISITION_COLUMNS)
    return rows, violations
