"""Jobs that train a model on the history and apply it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.models import carryover, glitches, profiles
from hoptime.models.travel_time import TravelRangeModel, TravelTimeModel
from hoptime.operators.history import ARRIVAL_COL
from hoptime.plans.common import read_history, read_samples
from hoptime.schemas import DURATION_COL
from hoptime.settings import DEFAULT_SPLIT, CleaningSettings
from hoptime.sources.folders import materialize, resolve_work_dir


def _split_train_test(
    samples: DataFrame, split: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split samples into train and test sets by arrival time. If train is empty, so is test."""
    train = samples.filter(F.col(ARRIVAL_COL) < split)
    test = samples.filter((F.col(ARRIVAL_COL) >= split) & F.lit(not train.isEmpty()))
    return train, test.withColumnRenamed(DURATION_COL, "actual_seconds")


def learned_travel_time(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Train a travel-time model, save it to a new `model_dir`, and predict on the test set."""
    train, test = _split_train_test(read_samples(spark, data_dir, cleaning), split)
    model = TravelTimeModel.fit(train, resolve_work_dir(spark, model_dir), cleaning)
    return model.predict(test).select("id", "actual_seconds", "predicted_seconds")


def learned_travel_ranges(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Train a model for 80% prediction intervals and apply it to the test set."""
    train, test = _split_train_test(read_samples(spark, data_dir, cleaning), split)
    model = TravelRangeModel.fit(train, resolve_work_dir(spark, model_dir), cleaning)
    return model.predict(test).select(
        "id", "actual_seconds", "low_seconds", "high_seconds"
    )


def learned_delay_carryover(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Fit a per-route regression of each segment's delay on the previous segment's delay."""
    return carryover.delay_carryover(read_samples(spark, data_dir, cleaning))


def cluster_pair_profiles(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Group stop pairs into four clusters by their daily travel-time profile."""
    daily_profiles = profiles.daily_profiles(read_samples(spark, data_dir, cleaning))
    return profiles.cluster_profiles(materialize(daily_profiles))


def learned_glitch_scores(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Score each stored segment from 0 to 1 by how likely it is to be a position glitch."""
    features = glitches.glitch_features(read_history(spark, data_dir), cleaning)
    return glitches.glitch_scores(materialize(features))
