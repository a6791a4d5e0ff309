"""A multiplicative travel-time model: a base time for the hop times a factor for the time of week.

Both components are medians, which minimise absolute error and are robust to outliers, and both are
shrunk toward coarser groups when samples are sparse. The number of parameters grows with the
network, so they are stored as tables, fitted with aggregations and applied with joins.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.functions.times import hour_of_day_type
from hoptime.operators.history import clamp_duration
from hoptime.operators.joins import lookup
from hoptime.operators.statistics import count_durations, weighted_median
from hoptime.schemas import PAIR
from hoptime.settings import MIN_BUCKET_SAMPLES, CleaningSettings
from hoptime.sources.folders import Folder, materialize

# Grouping sets whose median can serve as a base time, ordered from coarsest to finest.
_BASE_GROUPING_SETS = {
    "route": ("route_id",),
    "street": ("from_stop_id", "to_stop_id"),
    "pair": PAIR,
}

_PREDICTION_KEY = (*PAIR, "time_slot")

# Prior weight, in samples, of a coarser group's estimate when it is blended with a finer one.
_BASE_PRIOR = 0.25
_FACTOR_PRIOR = 200

# Log ratios are rounded to this many digits to bound the memory used by exact quantiles.
_RATIO_DIGITS = 2

_BASES_SCHEMA = """
    route_id string, direction_id string, from_stop_id string, to_stop_id string,
    support bigint, estimate double
"""
_FACTORS_SCHEMA = "route_id string, time_slot int, support bigint, estimate double"
_MANIFEST = "model.json"


def _time_slot() -> Column:
    return hour_of_day_type().alias("time_slot")


def _slot_counts(samples: DataFrame) -> DataFrame:
    return count_durations(samples, [*PAIR, _time_slot()])


def _estimate_per_key(
    df: DataFrame, estimate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `estimate_fn` to the distinct stop pairs and time slots, and join the results back."""
    slotted_df = df.select("*", _time_slot())
    estimates = estimate_fn(slotted_df.select(*_PREDICTION_KEY).distinct())
    return lookup(slotted_df, estimates, _PREDICTION_KEY, spread_by=["id"]).drop(
        "time_slot"
    )


def _select_grouping_set(estimates: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return the rows produced by the grouping set over exactly `keys`."""
    for col_name in estimates.drop("support", "estimate").columns:
        estimates = estimates.filter(
            F.isnotnull(col_name) if col_name in keys else F.isnull(col_name)
        )
    return estimates.select(*keys, "support", "estimate")


def _shrink_toward_level(
    df: DataFrame, col_name: str, level_df: DataFrame, prior: float
) -> DataFrame:
    """Shrink `col_name` toward a level's estimate, weighted by that estimate's sample count."""
    keys = level_df.drop("support", "estimate").columns
    support = F.zeroifnull("support")
    adjustment = (
        F.zeroifnull(F.col("estimate") - F.col(col_name)) * support / (support + prior)
    )
    return (
        lookup(df.drop("support"), level_df, keys)
        .withColumns({col_name: F.col(col_name) + adjustment, "support": support})
        .drop("estimate")
    )


@dataclass(frozen=True)
class TravelTimeModel:
    """A fitted, persisted travel-time model. All estimates are on a log scale.

    Attributes:
        bases: Median durations per stop pair, per street between two stops and per route.
        factors: Median ratios to the base per day type and hour, city-wide and per route.
        overall: The median of all training samples; None if there were none.
        settings: The bounds that predictions are clamped to.
    """

    bases: DataFrame
    factors: DataFrame
    overall: float | None
    settings: CleaningSettings

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        path: str,
        settings: CleaningSettings = CleaningSettings(),
    ) -> TravelTimeModel:
        """Fit a model, save it to the new folder `path` and return the reloaded model."""
        spark = samples.sparkSession
        folder = Folder(spark, path)
        support = F.sum("n").alias("support")
        counts = materialize(_slot_counts(samples))

        grouping_sets = [list(keys) for keys in _BASE_GROUPING_SETS.values()]
        pair_counts = counts.groupBy(*PAIR, "seconds").agg(F.sum("n").alias("n"))
        pair_counts.groupingSets([*grouping_sets, []], *PAIR).agg(
            support, F.log(weighted_median()).alias("estimate")
        ).write.parquet(folder / "bases")
        bases = spark.read.schema(_BASES_SCHEMA).parquet(folder / "bases")

        well_sampled_pairs = _select_grouping_set(bases, PAIR).filter(
            F.col("support") >= MIN_BUCKET_SAMPLES
        )
        log_ratio = F.round(F.log("seconds") - F.col("estimate"), _RATIO_DIGITS).alias(
            "ratio"
        )
        route_slot_keys = ["route_id", "time_slot"]
        ratio_counts = (
            lookup(counts, well_sampled_pairs, PAIR, "inner")
            .groupBy(*route_slot_keys, log_ratio)
            .agg(F.sum("n").alias("n"))
        )
        ratio_counts.groupingSets(
            [route_slot_keys, ["time_slot"]], *route_slot_keys
        ).agg(support, weighted_median("ratio").alias("estimate")).write.parquet(
            folder / "factors"
        )

        overall = _select_grouping_set(bases, ()).agg(F.max("estimate")).first()[0]
        bounds = {
            "min_seconds": settings.min_seconds,
            "max_seconds": settings.max_seconds,
        }
        folder.write_text(_MANIFEST, json.dumps({"overall": overall, "bounds": bounds}))
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TravelTimeModel:
        """Load a saved model. The manifest is written last, so a partial model fails to load."""
        folder = Folder(spark, path)
        manifest = json.loads(folder.read_text(_MANIFEST))
        return cls(
            bases=spark.read.schema(_BASES_SCHEMA).parquet(folder / "bases"),
            factors=spark.read.schema(_FACTORS_SCHEMA).parquet(folder / "factors"),
            overall=manifest["overall"],
            settings=CleaningSettings(**manifest["bounds"]),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, which is null only if the model had no training data.

        `df` must have an `id`, a route, a direction, both stops, a weekday and an hour. Values
        not seen in training are supported.
        """
        return _estimate_per_key(df, self.estimate).drop("pair_support")

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add `predicted_seconds` and `pair_support` for each stop pair and `time_slot`."""
        initial_cols = {
            "log_base": F.lit(self.overall).cast("double"),
            "log_factor": F.lit(0.0),
        }
        df = df.withColumns(initial_cols)
        for keys in (("time_slot",), ("route_id", "time_slot")):
            df = _shrink_toward_level(
                df,
                "log_factor",
                _select_grouping_set(self.factors, keys),
                _FACTOR_PRIOR,
            )
        for keys in _BASE_GROUPING_SETS.values():
            df = _shrink_toward_level(
                df, "log_base", _select_grouping_set(self.bases, keys), _BASE_PRIOR
            )

        seconds = clamp_duration(
            F.exp(F.col("log_base") + F.col("log_factor")), self.settings
        )
        return (
            df.withColumn("predicted_seconds", F.when(F.isnotnull("log_base"), seconds))
            .withColumnRenamed("support", "pair_support")
            .drop(*initial_cols)
        )


@dataclass(frozen=True)
class TravelRangeModel:
    """Prediction intervals for a `TravelTimeModel`, using split conformal prediction.

    In-sample errors would understate uncertainty most where data is sparse. Instead, a fraction of
    the samples is held out for calibration, and their error quantiles define the intervals,
    stratified by predicted duration and by the stop pair's sample count.

    Attributes:
        centre: The point prediction model.
        spreads: Lower and upper log error quantiles per error class; the null class pools them all.
    """

    centre: TravelTimeModel
    spreads: DataFrame

    _SET_ASIDE_ONE_IN = 4
    _ERRORS_PER_CLASS = 50
    _SPREADS = "error_class int, spread array<double>"

    @staticmethod
    def _error_class() -> Column:
        support_bin = F.ceil(F.log(4.0, F.col("pair_support") + 1))
        return (support_bin * 100 + F.floor(F.log2("predicted_seconds"))).cast("int")

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        path: str,
        settings: CleaningSettings = CleaningSettings(),
        coverage: float = 0.8,
    ) -> TravelRangeModel:
        """Fit prediction intervals with the target `coverage` and save them under `path`."""
        is_calibration = F.pmod(F.xxhash64("id"), cls._SET_ASIDE_ONE_IN) == 0
        point_model = TravelTimeModel.fit(
            samples.filter(~is_calibration), f"{path}/centre", settings
        )

        counts = materialize(_slot_counts(samples.filter(is_calibration)))
        predictions = point_model.estimate(counts.select(*_PREDICTION_KEY).distinct())
        log_error = F.round(
            F.log(F.col("seconds") / F.col("predicted_seconds")), _RATIO_DIGITS
        )
        tail_prob = (1 - coverage) / 2
        error_quantiles = F.percentile(
            log_error, [tail_prob, 1 - tail_prob], F.col("n")
        ).alias("spread")
        (
            lookup(
                counts,
                predictions.filter(F.isnotnull("predicted_seconds")),
                _PREDICTION_KEY,
                "inner",
            )
            .withColumn("error_class", cls._error_class())
            .rollup("error_class")
            .agg(error_quantiles, F.sum("n").alias("errors"))
            .filter(
                F.isnull("error_class") | (F.col("errors") >= cls._ERRORS_PER_CLASS)
            )
            .drop("errors")
            .write.parquet(f"{path}/spreads")
        )
        return cls.load(samples.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TravelRangeModel:
        """Load a saved model."""
        spreads = spark.read.schema(cls._SPREADS).parquet(f"{path}/spreads")
        return cls(TravelTimeModel.load(spark, f"{path}/centre"), spreads)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `low_seconds` and `high_seconds`, or the configured bounds if there was no data."""
        return _estimate_per_key(df, self._ranges)

    def _ranges(self, df: DataFrame) -> DataFrame:
        settings = self.centre.settings
        pooled_quantiles = (
            self.spreads.filter(F.isnull("error_class")).select("spread").scalar()
        )
        error_quantiles = F.coalesce("spread", pooled_quantiles)

        # Errors were rounded, so widen the interval by half a step to cover the unrounded values.
        half_step = 0.5 * 10**-_RATIO_DIGITS

        def compute_bound(log_error: Column, default_seconds: int) -> Column:
            seconds = F.round(F.col("predicted_seconds") * F.exp(log_error))
            return clamp_duration(F.coalesce(seconds, F.lit(default_seconds)), settings)

        predictions = self.centre.estimate(df).withColumn(
            "error_class", self._error_class()
        )
        return lookup(predictions, self.spreads, ["error_class"]).select(
            *_PREDICTION_KEY,
            compute_bound(error_quantiles[0] - half_step, settings.min_seconds).alias(
                "low_seconds"
            ),
            compute_bound(error_quantiles[1] + half_step, settings.max_seconds).alias(
                "high_seconds"
            ),
        )
