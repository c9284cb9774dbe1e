"""Detect sensor faults in level readings, using operator reviews as training labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.analytics.series import merge_duplicate_readings
from weirline.functions.clock import date_of
from weirline.functions.numbers import clamp, array_median
from weirline.models.linear import fit_logistic
from weirline.operators.timeline import assign_time_blocks, with_neighbouring_levels
from weirline.schemas import READING_KEY
from weirline.storage.scratch import materialize

_NEIGHBOUR_RADIUS = 3


def score_faults(reviews: DataFrame, readings: DataFrame, test_from: date) -> DataFrame:
    """Train on labelled reviews before ``test_from`` and give each later review a ``fault_score``.

    The features cover two sensor failure modes: spikes away from the neighbouring levels, and
    stuck values that repeat them exactly. Reviews with no matching reading are dropped. Unless
    the training data contains both classes, the score is based on the spike size alone.
    """
    reviewed = (
        reviews.select(READING_KEY).distinct().withColumn("reviewed", F.lit(True))
    )
    levels = assign_time_blocks(
        merge_duplicate_readings(readings).join(reviewed, READING_KEY, "left")
    )
    level = F.col("level_m")
    window_levels = F.array_compact("around")
    jump = F.col("jump_m")
    spread = F.col("spread_m")
    n_equal = F.col("n_equal")
    features = {
        "jump": F.log1p(clamp(jump, 5.0) / 0.05),
        "relative_jump": F.log1p(clamp(jump / (spread + 0.01), 100.0)),
        "spread": F.log1p(clamp(spread, 5.0) / 0.01),
        "share_equal": n_equal / (2 * _NEIGHBOUR_RADIUS),
        "all_equal": (n_equal == 2 * _NEIGHBOUR_RADIUS).cast("double"),
        "not_positive": (level <= 0).cast("double"),
    }
    features_df = (
        with_neighbouring_levels(
            levels, _NEIGHBOUR_RADIUS, lambda neighbours: F.col("reviewed")
        )
        .withColumn("median_m", array_median(window_levels))
        .withColumns(
            {
                "jump_m": F.abs(level - F.col("median_m")),
                "spread_m": array_median(
                    F.transform(window_levels, lambda x: F.abs(x - F.col("median_m")))
                ),
                "n_equal": F.size(F.filter(window_levels, lambda x: x == level)) - 1,
            }
        )
        .select(
            *READING_KEY, *(feature.alias(name) for name, feature in features.items())
        )
    )
    samples = materialize(reviews.join(features_df, READING_KEY), "fault-samples")

    train_df = samples.filter((date_of() < test_from) & F.col("faulty").isNotNull())
    probability = fit_logistic(train_df, list(features), F.col("faulty"))
    score = 1 - F.exp(-F.col("jump")) if probability is None else probability
    return samples.filter(date_of() >= test_from).select(
        "review_id", "station_name", "observed_at", "faulty", score.alias("fault_score")
    )
