"""Predict the probability that a feed that is not currently failing will fail within the next few buckets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    nullif,
    sqrt,
    try_divide,
    when,
)

from feedvitals.functions.clocks import DAY, MINUTE, seconds_between, utc_lit
from feedvitals.functions.grading import FAIL, HEALTH_RULES, WARN, has_status
from feedvitals.functions.spans import BUCKET_MINUTES
from feedvitals.operators.facts import BUCKET_KEY
from feedvitals.operators.reliability import with_rolling_fail_rates
from feedvitals.session import materialize

HORIZON_BUCKETS = 3
DEFAULT_PROBABILITY = 0.5

_BUCKETS_PER_DAY = DAY // (BUCKET_MINUTES * MINUTE)
_TRAILING_HOURS = (1, 6, 24)


def build_failure_examples(health: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Build ``features`` and the ``fails_soon`` label for non-failing buckets with a full forecast horizon.

    Features use only the feed's thresholds and its buckets up to the current one. All are normalized
    to roughly unit scale and are comparable across feeds, so a single model can serve every feed.
    """
    feed_window = Window.partitionBy("feed_type").orderBy("bucket_start_utc")
    cumulative_window = feed_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Avoid label leakage: an earlier example's label is known only once its horizon has passed.
    known_label_window = feed_window.rowsBetween(
        Window.unboundedPreceding, -HORIZON_BUCKETS
    )
    is_failing = has_status(FAIL)

    future_failures = [
        lead(is_failing, offset).over(feed_window)
        for offset in range(1, HORIZON_BUCKETS + 1)
    ]
    labelled = with_rolling_fail_rates(
        health.join(thresholds, "feed_type"), _TRAILING_HOURS
    ).withColumn(
        "fails_soon", when(future_failures[-1].isNotNull(), greatest(*future_failures))
    )

    past_label = when(~is_failing, col("fails_soon"))
    past_odds = (count_if(past_label).over(known_label_window) + 1) / (
        count_if(~past_label).over(known_label_window) + 10
    )
    last_failure_ts = F.max(when(is_failing, col("bucket_end_utc"))).over(
        cumulative_window
    )
    features = [
        log(past_odds),
        # Lag by one day to capture recurring daily service pauses.
        lag("fails_soon", _BUCKETS_PER_DAY).over(feed_window),
        lag(past_label, _BUCKETS_PER_DAY).over(feed_window),
        sqrt(
            BUCKET_MINUTES
            * MINUTE
            / nullif(seconds_between(last_failure_ts, "bucket_end_utc"), lit(0))
        ),
        has_status(WARN),
        *[col(f"fail_rate_{hours}h") for hours in _TRAILING_HOURS],
    ]
    for rule in HEALTH_RULES:
        utilization = _threshold_utilization(rule.measurement, rule.limit)
        features += [
            utilization,
            utilization * utilization,
            lag(utilization).over(feed_window),
        ]

    feature_array = array(
        *[coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    )
    with_features = labelled.withColumn("features", feature_array)
    return with_features.where(~is_failing & isnotnull("fails_soon")).select(
        *BUCKET_KEY, "fails_soon", "features"
    )


def forecast_failures(
    health: DataFrame, thresholds: DataFrame, test_start: datetime
) -> DataFrame:
    """Fit a logistic regression on examples whose label is known before ``test_start``, and score later ones.

    Examples whose horizon crosses ``test_start`` are excluded from both sets to prevent label leakage.
    """
    examples = materialize(build_failure_examples(health, thresholds)).withColumn(
        "features", array_to_vector(col("features"))
    )
    train_cutoff = test_start - timedelta(
        minutes=BUCKET_MINUTES * (HORIZON_BUCKETS + 1)
    )
    train_set = examples.where(col("bucket_start_utc") <= utc_lit(train_cutoff))
    test_set = examples.where(col("bucket_start_utc") >= utc_lit(test_start))

    total_count, failure_count = train_set.agg(
        count("*"), count_if("fails_soon")
    ).first()
    if 0 < failure_count < total_count:
        estimator = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)
        test_set = estimator.fit(
            train_set.withColumn("label", col("fails_soon").cast("double"))
        ).transform(test_set)
        probability = vector_to_array(col("probability"))[1]
    else:
        # The training set has fewer than two classes, so fall back to the smoothed base rate.
        probability = lit((failure_count + DEFAULT_PROBABILITY) / (total_count + 1))
    return test_set.select(
        *BUCKET_KEY, "fails_soon", probability.alias("fail_probability")
    )


def _threshold_utilization(measurement: str, threshold: str) -> Column:
    """Return the ratio of a measurement to its threshold, clamped to [0, 2], or 0 if there is no threshold."""
    return least(greatest(try_divide(measurement, threshold), lit(0.0)), lit(2.0))
