"""Forecast the next minute's hits from the preceding 15 minutes."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.frames import alias_columns
from windrow.functions.times import (
    DAY,
    MINUTE,
    epoch_seconds,
    from_seconds,
    floor_to_window,
)
from windrow.operators.hits import Target, extract_hits
from windrow.operators.traffic import count_hits_per_minute
from windrow.scratch import materialize

_HISTORY_MINUTES = 15
_RIDGE_PENALTY = 0.05

# Variation within this many Poisson standard deviations (about sqrt(count)) is treated as noise.
_NOISE_BAND = 3


@dataclass(frozen=True)
class BacktestResult:
    """Forecasts for held-out minutes, with the RMSE of the model and of a last-value baseline.

    ``model_rmse`` is None if no model was fitted; both are None if no minute was held out.
    """

    predictions: DataFrame
    model_rmse: float | None
    naive_rmse: float | None


def backtest(batches: DataFrame, target: Target) -> BacktestResult:
    """Train on the first 75% of the ingest minutes and forecast the last 25%.

    The model is a ridge regression on the change from the previous minute. It learns the decay
    rates of noise around the recent median and of bursts above it. A drop beyond the noise band,
    or a rise that has plateaued, is treated as a level shift. If the training labels have zero
    variance, no model is fitted and the forecast falls back to the previous minute's count.
    """
    minute_range = _get_ingest_minute_range(batches)
    test_start_s = minute_range.stop - len(minute_range) // 4 * MINUTE
    actual = F.col("actual")
    previous = F.col("previous")
    is_training = (F.col("minute_s") < test_start_s) & previous.isNotNull()

    features = materialize(
        _with_features(
            _count_hits_per_minute(extract_hits(batches, target), minute_range)
        ),
        "minutes",
        spread=F.stddev_pop(F.when(is_training, F.col("label"))),
    )
    weights = []
    if features.measures["spread"]:
        weights = _fit(
            features.rows.filter(is_training),
            _RIDGE_PENALTY * features.measures["spread"],
        )
    change = sum(weight * F.col("inputs")[i] for i, weight in enumerate(weights))
    predicted = F.greatest(previous + change, F.lit(0.0))

    def rmse(forecast: Column) -> Column:
        return F.sqrt(F.avg(F.pow(actual - forecast, 2)))

    test_data = features.rows.filter(F.col("minute_s") >= test_start_s)
    predictions = test_data.select(
        from_seconds("minute_s").alias("window_start"),
        actual,
        predicted.alias("predicted"),
    )
    model_rmse, naive_rmse = test_data.agg(rmse(predicted), rmse(previous)).first()
    return BacktestResult(predictions, model_rmse if weights else None, naive_rmse)


def _get_ingest_minute_range(batches: DataFrame) -> range:
    minute = floor_to_window(epoch_seconds("ingest_time"), MINUTE)
    first_s, last_s = batches.agg(F.min(minute), F.max(minute)).first()
    return range(0) if first_s is None else range(first_s, last_s + MINUTE, MINUTE)


def _count_hits_per_minute(hits: DataFrame, minute_range: range) -> DataFrame:
    """Count the ``actual`` hits for every minute in the range, filling gaps with zero."""
    all_minutes = hits.sparkSession.range(
        minute_range.start, minute_range.stop, minute_range.step
    ).toDF("minute_s")
    counts = all_minutes.join(count_hits_per_minute(hits), "minute_s", "left")
    return counts.select("minute_s", F.zeroifnull("count").alias("actual"))


def _with_features(minute_counts: DataFrame) -> DataFrame:
    """Add ``previous``, ``inputs`` and ``label``, partitioning by day with a lookback overlap."""
    current_day = floor_to_window("minute_s", DAY)
    overlap_day = floor_to_window(F.col("minute_s") + _HISTORY_MINUTES * MINUTE, DAY)
    lookback_window = (
        Window.partitionBy("day_s")
        .orderBy("minute_s")
        .rowsBetween(-_HISTORY_MINUTES, -1)
    )
    with_history = (
        minute_counts.withColumn(
            "day_s", F.explode(F.sequence(current_day, overlap_day, F.lit(DAY)))
        )
        .withColumn(
            "history",
            F.collect_list(F.col("actual").cast("double")).over(lookback_window),
        )
        .filter(F.col("day_s") == current_day)
    )
    previous = F.try_element_at("history", F.lit(-1))
    median = F.get(F.sort_array("history"), (F.array_size("history") / 2).cast("int"))
    deviation = previous - median
    noise_band = _NOISE_BAND * F.sqrt(median + 1)
    last_step = F.abs(previous - F.try_element_at("history", F.lit(-2)))
    noise = _clamp(deviation, noise_band)
    burst = F.greatest(F.least(deviation - noise_band, last_step), F.lit(0.0))
    # Clip the label: burst onsets are unpredictable, and one large outlier would dominate the fit.
    label = _clamp(F.col("actual") - previous, F.abs(deviation) + noise_band)
    columns = {"previous": previous, "inputs": F.array(noise, burst), "label": label}
    return with_history.select("minute_s", "actual", *alias_columns(columns))


def _clamp(value: Column, limit: Column) -> Column:
    return F.greatest(-limit, F.least(value, limit))


def _fit(training_data: DataFrame, penalty: float) -> list[float]:
    examples = training_data.select(
        "label", array_to_vector("inputs").alias("features")
    )
    regression = LinearRegression(solver="normal", fitIntercept=False, regParam=penalty)
    return [float(weight) for weight in regression.fit(examples).coefficients]
