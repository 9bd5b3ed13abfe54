"""Expected loss: probability of default (PD) * exposure at default (EAD) * loss given default (LGD)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from headroom.plans.defaults.write_offs import get_overdraft_bookings
from headroom.plans.repayment.agreements import LOAN_BACKED_PLANS


def loss_rate(dataset: DataFrame, ledger_txn: DataFrame, as_of: date) -> float | None:
    """Return the exposure-weighted LGD of defaults up to ``as_of``, or None if there are none.

    Only debt that remained on the overdraft is included. A user's loss is write-offs minus recoveries from the
    default date through ``as_of``, clipped to the range [0, EAD].
    """
    observed_defaults = dataset.filter(
        f"product NOT IN {LOAN_BACKED_PLANS} AND ead > 0 AND default_date <= DATE '{as_of}'"
    )
    daily_bookings = (
        get_overdraft_bookings(ledger_txn)
        .groupBy("user_id", "day")
        .agg(expr("sum(eur_value) AS booked"))
    )
    net_loss_expr = (
        f"sum(booked) FILTER (WHERE day BETWEEN default_date AND DATE '{as_of}') AS net"
    )
    losses = (
        observed_defaults.join(daily_bookings, "user_id", "left")
        .groupBy("user_id", "ead")
        .agg(expr(net_loss_expr))
    )
    return losses.selectExpr(
        "sum(least(greatest(double(net), 0), ead)) / sum(ead)"
    ).first()[0]


def compute_expected_losses(
    probabilities: DataFrame, forecasts: DataFrame, lgd: float | None
) -> DataFrame:
    """Multiply PD, LGD and forecast EAD for each user. A negative EAD forecast is floored at zero."""
    return (
        probabilities.join(forecasts, "user_id")
        .withColumn("loss_rate", lit(lgd).cast("double"))
        .selectExpr(
            "user_id",
            "probability",
            "forecast_ead",
            "loss_rate",
            "probability * loss_rate * greatest(forecast_ead, 0) AS expected_loss",
        )
    )
