"""Figures about how governments answer requests: outcomes by year and days to a decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.operators.issues import issues


def year_of(date: Column | str) -> Column:
    """The year that a date text begins with, null when its first four characters aren't all digits."""
    return F.regexp_extract(date, "^([0-9]{4})", 1).try_cast("int")


def outcomes_by_year(records: DataFrame) -> DataFrame:
    """Requests, released pages and requests per decision, for each division and year.

    ``records`` has ``division_id, date, decision, number_of_pages``. Requests
    without a decision are ``undecided``.
    """
    per_decision = [F.count_if(F.col("decision") == d).alias(d.replace(" ", "_")) for d in V.DECISIONS]
    return records.groupBy("division_id", year_of("date").alias("year")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("number_of_pages"), F.lit(0)).cast("bigint").alias("number_of_pages"),
        *per_decision,
        F.count_if(F.col("decision").isNull()).alias("undecided"),
    )


def _calendar_day(text: Column | str) -> Column:
    """The date written as YYYY-MM-DD, null for any other text and for days that don't exist."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def _days_to_decision() -> Column:
    return F.date_diff(_calendar_day("date"), _calendar_day("date_accepted"))


def response_times(records: DataFrame) -> DataFrame:
    """Median and longest days from receipt to decision, for each division and year of receipt.

    Records without both days take no part. Those decided before they were
    received are counted as ``reversed`` and enter no other figure.
    """
    days = F.col("_days")
    answered = F.when(days >= 0, days)
    return (
        records.withColumn("_days", _days_to_decision())
        .where(days.isNotNull())
        .groupBy("division_id", year_of("date_accepted").alias("year"))
        .agg(
            F.count(answered).alias("requests"),
            F.median(answered).alias("median_days"),
            F.max(answered).cast("bigint").alias("longest_days"),
            F.count_if(days < 0).alias("reversed"),
        )
    )


def reversed_date_issues(records: DataFrame) -> DataFrame:
    """An issue per record that was decided before it was received."""
    wrong = records.where(_days_to_decision() < 0)
    return issues(wrong, F.col("division_id"), F.col("row_id"), "decided_before_received", "date", F.col("date"), F.col("date_accepted"))


FEES = ("application_fee", "processing_fee", "waived_fees", "unpaid_fees")


def fees_by_year(records: DataFrame) -> DataFrame:
    """Exact sums of every kind of fee, and how many requests cost anything, for each division and year.

    ``records`` has ``division_id, date`` and the columns of ``FEES``. Only
    amounts written with two decimals count, such as ``5.00``.
    """
    amounts = {fee: F.when(F.col(fee).rlike(r"\A[0-9]+\.[0-9]{2}\z"), F.col(fee).try_cast("decimal(38,2)")) for fee in FEES}
    charged = F.coalesce(F.greatest("application_fee", "processing_fee") > 0, F.lit(False))
    none = F.lit(0).cast("decimal(38,2)")
    return (
        records.select("division_id", year_of("date").alias("year"), *[amount.alias(fee) for fee, amount in amounts.items()])
        .groupBy("division_id", "year")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(charged).alias("charged"), *[F.coalesce(F.sum(fee), none).alias(fee) for fee in FEES])
    )


def open_requests_by_month(records: DataFrame) -> DataFrame:
    """Requests received, decided and still open at the end of each month, and the age in days of the oldest open one.

    Records without both days, or decided before they were received, take no
    part. Every month from a division's first receipt to its last decision has a
    row. Records are first counted by month, so that what is sorted within a
    division is as short as its history: of the requests decided after a month,
    the earliest received is the oldest open one if it had arrived by then.
    """
    days = records.where(_days_to_decision() >= 0).select("division_id", _calendar_day("date_accepted").alias("received"), _calendar_day("date").alias("decided"))
    arrivals = days.groupBy("division_id", F.trunc("received", "month").alias("month")).agg(F.count(F.lit(1)).alias("received"))
    decisions = days.groupBy("division_id", F.trunc("decided", "month").alias("month")).agg(F.count(F.lit(1)).alias("decided"), F.min("received").alias("_earliest"))
    spans = days.groupBy("division_id").agg(F.trunc(F.min("received"), "month").alias("first"), F.trunc(F.max("decided"), "month").alias("last"))
    months = spans.select("division_id", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    known = months.join(arrivals, ["division_id", "month"], "left").join(decisions, ["division_id", "month"], "left").fillna(0, ["received", "decided"])
    by_month = Window.partitionBy("division_id").orderBy("month")
    still_open = F.sum(F.col("received") - F.col("decided")).over(by_month)
    earliest = F.min("_earliest").over(by_month.rowsBetween(1, Window.unboundedFollowing))
    return known.select(
        "division_id",
        F.date_format("month", "yyyy-MM").alias("month"),
        "received",
        "decided",
        still_open.alias("open"),
        F.when(still_open > 0, F.date_diff(F.last_day("month"), earliest)).cast("bigint").alias("oldest_days"),
    )


def missing_request_numbers(requests: DataFrame) -> DataFrame:
    """Runs of numbers that a series of requests leaves out, from 1 to the greatest one published.

    ``requests`` has ``division_id, identifier``. Identifiers such as
    ``AG-2015-00042`` belong to the series ``AG-2015`` of their division; others
    are ignored, as is the number 0. A series has at most 99,999 distinct numbers.
    """
    parts = r"\A([A-Z]+-[0-9]{4})-([0-9]{5})\z"
    identifier = F.trim("identifier")
    number = F.regexp_extract(identifier, parts, 2).cast("bigint")
    numbered = requests.where(identifier.rlike(parts)).select("division_id", F.regexp_extract(identifier, parts, 1).alias("series"), number.alias("number"))
    published = numbered.where("number > 0").distinct()
    before = F.lag("number", 1, 0).over(Window.partitionBy("division_id", "series").orderBy("number"))
    return published.withColumn("_before", before).where("number > _before + 1").select(
        "division_id",
        "series",
        (F.col("_before") + 1).alias("first_missing"),
        (F.col("number") - 1).alias("last_missing"),
        (F.col("number") - F.col("_before") - 1).alias("missing"),
    )
