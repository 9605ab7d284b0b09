"""Predicts, when an invoice is created, how likely it is to miss each of its due dates.

The share of late payments depends most on how many days lie between creation
and due date; the kind of invoice then shifts it. Both are learned by counting
earlier deadlines, so that training is two aggregations however long the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ocelot.functions.columns import zoneless_micros
from ocelot.plans.p2p import invoice_deadlines_met, payment_events
from ocelot.session import written
from ocelot.sources.tables import P2PTables

DAY_MICROS = 86_400_000_000


def due_dates(t: P2PTables) -> DataFrame:
    """Each due date with the days it leaves, the invoice's kind and whether its payment was late.

    ``late`` is null while no payment at all is recorded at or after the due date.
    """
    recorded_until = payment_events(t).agg(F.max("ts")).first()[0]
    known = F.col("deadline_ts") <= F.lit(recorded_until).cast(T.TimestampNTZType())
    invoices = t["ap_invoices"].groupBy("invoice_id").agg(F.max(F.struct("creation_date", "invoice_type_lookup_code")).alias("invoice"))
    dues = invoice_deadlines_met(t).where(F.col("deadline") == "INVOICE DUE_DATE").join(invoices, "invoice_id")
    days = F.floor((zoneless_micros("deadline_ts") - zoneless_micros("invoice.creation_date")) / F.lit(DAY_MICROS))
    return dues.select(
        "invoice_id", "deadline_ts", F.col("invoice.creation_date").alias("created_ts"), days.alias("days"),
        F.coalesce("invoice.invoice_type_lookup_code", F.lit("")).alias("kind"),
        F.when(F.col("met"), F.lit(False)).when(known, F.lit(True)).alias("late"),
    )


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def predict_late(dues: DataFrame, at: str) -> DataFrame:
    """Scores the due dates of invoices created from ``at`` on, by the earlier ones that fell due before.

    Columns: invoice_id, deadline_ts, late_probability, late, and share_by_days, the simple
    prediction from the days alone. A number of days or a kind never seen before shifts nothing.
    """
    start = F.lit(at).cast(T.TimestampNTZType())
    past = dues.where((F.col("created_ts") < start) & (F.col("deadline_ts") < start) & F.col("late").isNotNull())
    late = F.count_if("late")
    by_days = written(past.groupBy("days").agg(((late + 1) / (F.count(F.lit(1)) + 2)).alias("share_by_days")))
    number = F.count(F.lit(1)) + 1
    shift = _log_odds((late + 0.5) / number) - _log_odds((F.sum("share_by_days") + 0.5) / number)
    by_kind = written(past.join(by_days, "days").groupBy("kind").agg(shift.alias("shift")))

    scored = (
        dues.where(F.col("created_ts") >= start)
        .join(by_days, "days", "left").join(by_kind, "kind", "left")
        .withColumn("share_by_days", F.coalesce("share_by_days", F.lit(0.5)))
    )
    odds = F.exp(_log_odds(F.col("share_by_days")) + F.coalesce("shift", F.lit(0.0)))
    # a double just below 1 keeps certain cases from an infinite loss
    return scored.select("invoice_id", "deadline_ts", F.least(odds / (1 + odds), F.lit(1 - 1e-12)).alias("late_probability"), "late", "share_by_days")


def log_losses(predicted: DataFrame) -> DataFrame:
    """One row: how many due dates have a known outcome, and the mean log loss of both predictions over them."""

    def loss(probability: str) -> Column:
        return F.avg(-F.log(F.when(F.col("late"), F.col(probability)).otherwise(1 - F.col(probability))))

    return predicted.where(F.col("late").isNotNull()).agg(
        F.count(F.lit(1)).alias("deadlines"), loss("late_probability").alias("log_loss"), loss("share_by_days").alias("log_loss_by_days")
    )
