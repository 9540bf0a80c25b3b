"""Channel value over time, and repair of misspelt channel names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.plans.channels import customer_load, unknown_channel_report

# Unicode white space, hyphens and underscores.
_BLANKS = re.compile("[\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000_-]+")


def channel_monthly_value(acquisitions: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """Customers and mean cost, revenue and lifetime value per channel and acquisition month.

    A customer counts in the month of its earliest known acquisition time; those without a
    time form the null month.
    """
    customers = customer_load(acquisitions, channels).filter(F.col("channel_id").isNotNull())
    first = dates.groupBy("customer_id").agg(F.min("acquired_at").alias("_acquired_at"))
    rows = customers.join(first, "customer_id", "left") \
        .withColumn("month", F.trunc(F.to_date("_acquired_at"), "month"))
    means = rows.groupBy("channel_id", "month").agg(
        F.count(F.lit(1)).cast("long").alias("n_customers"), F.avg("cost").alias("mean_cost"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        F.avg("lifetime_value").alias("mean_lifetime_value"))
    return means.join(channels.select(F.col("channel_id").cast("long"), "name"), "channel_id") \
        .select("channel_id", "month", "name", "n_customers", "mean_cost", "mean_revenue", "mean_lifetime_value")


@F.pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Names without accents and case, with single blanks for white space, '-' and '_'."""
    def fold(name):
        plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
        return _BLANKS.sub(" ", plain.lower()).strip(" ")
    return names.map(fold, na_action="ignore")


def channel_name_repair(acquisitions: DataFrame, channels: DataFrame) -> DataFrame:
    """The channel that each unknown channel text means, null if none or several fit.

    Only distinct texts are folded, after their rows and customers have been counted.
    """
    known = channels.groupBy(folded_name("name").alias("_folded")).agg(
        F.count(F.lit(1)).alias("_names"), F.max(F.struct("channel_id", "name")).alias("_channel"))
    found = unknown_channel_report(acquisitions, channels).withColumn("_folded", folded_name("channel"))
    return found.join(known.filter("_names = 1"), "_folded", "left").select(
        "channel", F.col("_channel.channel_id").cast("long").alias("channel_id"),
        F.col("_channel.name").alias("name"), "n_rows", "n_customers")
