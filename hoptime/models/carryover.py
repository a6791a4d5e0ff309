"""Estimate how strongly one hop's delay predicts the next hop's delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.operators.history import ARRIVAL_COL, DEPARTURE_COL
from hoptime.operators.statistics import with_bucket_median
from hoptime.operators.trips import with_previous_hop
from hoptime.schemas import DURATION_COL
from hoptime.sources.folders import materialize


def delay_carryover(samples: DataFrame, min_samples: int = 30) -> DataFrame:
    """Fit a per-route least-squares regression of each hop's delay on the previous hop's delay.

    Delay is `log(duration / bucket median)`, so a live prediction for the next hop can be
    multiplied by `exp(intercept + slope * delay)`.
    """
    hop_cols = (
        "id",
        "route_id",
        "vehicle_ref",
        "from_stop_id",
        "to_stop_id",
        DEPARTURE_COL,
        ARRIVAL_COL,
    )
    delay = F.log(F.col(DURATION_COL) / F.col("median_seconds"))
    delays = materialize(
        with_bucket_median(samples).select(*hop_cols, delay.alias("delay"))
    )
    has_variance = F.min("previous_delay") < F.max("previous_delay")
    return (
        with_previous_hop(delays, "delay", "previous_delay")
        .groupBy("route_id")
        .agg(
            F.count("previous_delay").alias("sample_count"),
            F.when(has_variance, F.regr_slope("delay", "previous_delay")).alias(
                "slope"
            ),
            F.when(has_variance, F.regr_intercept("delay", "previous_delay")).alias(
                "intercept"
            ),
        )
        .filter(F.col("sample_count") >= min_samples)
    )
