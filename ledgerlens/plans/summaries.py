"""Questions about any range of days, answered from one small stored summary per day.

A summary is a theta sketch of the day's senders.  Sketches of several days can be joined and intersected, so
the ledger is read once, however many periods are asked for later.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import utc_day
from ledgerlens.sources.lines import transaction_fields

#: Sketches keep 2^14 hashes (128 KB at most), for a standard error of 0.8%.
SKETCH_SIZE = 14


def daily_senders(tx_lines: DataFrame) -> DataFrame:
    """One row per UTC ``day`` that holds transactions, with a sketch of its distinct ``senders``."""
    rows = transaction_fields(tx_lines, [("block_timestamp", "timestamp"), "from_address"]).where("block_timestamp IS NOT NULL AND from_address IS NOT NULL")
    return rows.groupBy(utc_day("block_timestamp").alias("day")).agg(F.theta_sketch_agg("from_address", SKETCH_SIZE).alias("senders"))


def senders_in_periods(summaries: DataFrame, periods: Sequence[tuple[datetime.date, datetime.date]] | None = None) -> DataFrame:
    """Estimated distinct senders of each period, and how many of them also sent in the equally many days before it.

    ``periods`` are first and last days, both included; by default every calendar quarter with a summary.  Periods
    without summaries count 0.  ``returning_senders`` is off by a share of all senders of both stretches.
    """
    if periods is None:
        quarter = F.trunc("day", "quarter")
        asked = summaries.select(quarter.alias("first_day"), F.last_day(F.add_months(quarter, 2)).alias("last_day"))
    else:
        if any(last < first for first, last in periods):
            raise ValueError("a period ends before it begins")
        asked = summaries.sparkSession.createDataFrame(list(periods), "first_day date, last_day date")
    length = F.datediff("last_day", "first_day") + 1
    days = asked.distinct().withColumn("day", F.explode(F.sequence(F.date_sub("first_day", length), F.col("last_day"))))
    during = F.col("day") >= F.col("first_day")
    joined = days.join(summaries, "day", "left").groupBy("first_day", "last_day").agg(
        F.theta_union_agg(F.when(during, F.col("senders")), SKETCH_SIZE).alias("now"),
        F.theta_union_agg(F.when(~during, F.col("senders")), SKETCH_SIZE).alias("before"),
    )
    return joined.select(
        "first_day", "last_day", F.theta_sketch_estimate("now").alias("distinct_senders"),
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("returning_senders"),
    )
