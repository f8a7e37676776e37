"""Taxes and surcharges due per vendor and trip month, with what late files changed.

Accounts of a month are closed when its file has arrived.  Files of later months still bring trips
of that month, so the sums are kept apart by when a trip was first delivered.  A trip that is
delivered again counts once, as of its earliest file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.periods import parse_period, period_index
from farebox.trips import CONTENT_COLUMNS, DEFAULT_END, DEFAULT_START, PICKUP

FEES = ["mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee", "cbd_congestion_fee"]


def settle_fees(trips: DataFrame, start=DEFAULT_START, end=DEFAULT_END, fees=FEES, ts: str = PICKUP) -> DataFrame:
    """One row per vendor, month of pickup and fee that any trip carries an amount of.

    ``at_close`` sums trips delivered by the file of their month or an earlier one,
    ``later_change`` those of later files, ``due`` both.  Reversals count with their sign.  Pickups
    that are NULL or outside the months from ``start`` to ``end`` are left out.  Copies of a trip
    collapse before the shuffle, and fees become rows only once they are summed.
    """
    first, last = parse_period(start).index, parse_period(end).index
    trip_month = F.year(ts) * 12 + F.month(ts) - 1
    per_trip = trips.where(trip_month.between(first, last)).groupBy(*CONTENT_COLUMNS).agg(F.min(period_index()).alias("_delivered"))
    on_time = F.col("_delivered") <= trip_month
    sums = per_trip.groupBy("vendor_id", F.trunc(ts, "MONTH").alias("trip_month")).agg(*[
        F.struct(F.lit(fee).alias("fee"), F.count(fee).alias("amounts"), F.sum(F.when(on_time, F.col(fee))).alias("at_close"),
                 F.sum(F.when(~on_time, F.col(fee))).alias("later_change")).alias(fee)
        for fee in fees])
    money = {c: F.coalesce(f"of.{c}", F.lit(0)).cast("decimal(20,2)") for c in ("at_close", "later_change")}
    return (
        sums.select("vendor_id", "trip_month", F.explode(F.array(*fees)).alias("of"))
        .where("of.amounts > 0")
        .select("vendor_id", "trip_month", "of.fee", *[c.alias(name) for name, c in money.items()],
                (money["at_close"] + money["later_change"]).cast("decimal(20,2)").alias("due"))
    )
