"""Small models trained on fleet data: size estimation, usage clustering and a virtual sensor."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    stddev_pop,
    when,
)

from signalyard.columns import PATH, SESSION, SIGNAL, TIME, VALUE
from signalyard.functions.times import bucket
from signalyard.operators.catalog import filter_avro_files, numeric_size
from signalyard.operators.series import (
    filter_series_messages,
    filter_valid_measurements,
)
from signalyard.sources.scratch import materialize, materialize_with_metrics

SPEED = "vehicle_speed"
ENGINE_SPEED = "engine_rpm"
THROTTLE = "throttle_pos"
FUEL_RATE = "fuel_rate"

# File count at which the per-firmware fit and the global fit have equal weight.
_LINE_PRIOR_WEIGHT = 6


def estimate_sizes(
    files: DataFrame, catalog: DataFrame, is_holdout: Column
) -> DataFrame:
    """Estimate each Avro file's message count from its byte size and firmware, without opening it.

    Trains on files that have a declared size and don't match `is_holdout`, and returns estimates
    for the rest. Some declared sizes are wrong, so each firmware is fitted with Tukey's
    median-based resistant line. The fewer files a firmware has, the more its estimate is shrunk
    towards the global fit.
    """
    size = numeric_size()
    declared_sizes = catalog.groupBy(PATH).agg(
        F.min(when(size >= 0, size)).alias("declared_size"),
        F.min("firmware").alias("firmware"),
    )
    dataset = materialize(
        filter_avro_files(files)
        .join(declared_sizes, PATH, "left")
        .withColumn("is_training", isnotnull("declared_size") & ~is_holdout)
    )
    # Each file contributes to its firmware's fit and to the global fit, keyed by the empty string.
    firmware_key_sql = "concat('firmware ', firmware)"
    training = dataset.filter("is_training").selectExpr(
        "byte_count AS x",
        "declared_size AS y",
        f"explode(array_compact(array({firmware_key_sql}, ''))) AS line",
    )
    fitted_lines = materialize_with_metrics(_fit_resistant_lines(training))

    estimated = dataset.filter("NOT is_training")
    for name, key_sql in {"own": firmware_key_sql, "common": "''"}.items():
        joined = estimated.withColumn("line", expr(key_sql)).join(
            fitted_lines.join_side, "line", "left"
        )
        estimated = joined.selectExpr(
            *estimated.columns,
            f"intercept + slope * byte_count AS {name}",
            f"points AS {name}_files",
        )
    firmware_pred = _finite_or_null("own")
    global_pred = _finite_or_null("common")
    weight = F.pow("own_files", 4) / (F.pow("own_files", 4) + _LINE_PRIOR_WEIGHT**4)
    prediction = greatest(
        coalesce(
            global_pred + weight * (firmware_pred - global_pred),
            firmware_pred,
            global_pred,
        ),
        lit(0.0),
    )
    return estimated.select(PATH, "declared_size", prediction.alias("estimated_size"))


def _fit_resistant_lines(points: DataFrame) -> DataFrame:
    """Fit each `line`: slope from the outer thirds' medians, intercept from the median residual."""

    def median_delta_sql(name: str) -> str:
        left, right = (
            f"if(x {condition}, double({name}), NULL)"
            for condition in ("<= thirds[0]", ">= thirds[1]")
        )
        return f"(percentile_approx({right}, 0.5) - percentile_approx({left}, 0.5))"

    # If y doesn't increase between the outer thirds (e.g. a single point), use the median of y / x.
    slope_sql = f"""coalesce(if({median_delta_sql("y")} > 0, try_divide({median_delta_sql("y")}, {median_delta_sql("x")}), NULL),
                         percentile_approx(try_divide(y, x), 0.5), 0D) AS slope"""
    by_line = points.groupBy("line")
    tertiles = materialize_with_metrics(
        by_line.agg(percentile_approx("x", [1 / 3, 2 / 3]).alias("thirds"))
    )
    slopes = materialize_with_metrics(
        points.join(tertiles.join_side, "line").groupBy("line").agg(expr(slope_sql))
    )
    return (
        points.join(slopes.join_side, "line")
        .groupBy("line", "slope")
        .agg(
            expr("percentile_approx(y - slope * x, 0.5) AS intercept"),
            expr("count(*) AS points"),
        )
    )


def cluster_sessions_by_usage(
    messages: DataFrame, cluster_count: int = 4, min_readings: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster sessions with k-means on standardised vehicle speed and engine speed features."""
    readings = filter_valid_measurements(
        messages.filter(isnotnull(SESSION) & col(SIGNAL).isin(SPEED, ENGINE_SPEED))
    )
    speed = _signal_value(SPEED)
    engine_speed = _signal_value(ENGINE_SPEED)
    features = {
        "mean_speed": avg(speed),
        "stddev_speed": stddev_pop(speed),
        "mean_rpm": avg(engine_speed),
    }
    session_features = readings.groupBy(SESSION).agg(
        *(value.alias(name) for name, value in features.items()),
        least(count(speed), count(engine_speed)).alias("readings"),
    )
    scaling_stats = {
        name: array(avg(_finite_or_null(name)), stddev_pop(_finite_or_null(name)))
        for name in features
    }
    sessions = materialize_with_metrics(
        session_features.filter(col("readings") >= min_readings).drop("readings"),
        **scaling_stats,
    )
    scaled_features = [
        coalesce((_finite_or_null(name) - mean) / stddev, lit(0.0))
        for name, (mean, stddev) in sessions.metrics.items()
        if stddev and 1e-12 * abs(mean) < stddev < float("inf")
    ]
    if not scaled_features:
        return sessions.frame.withColumn("cluster", lit(0))
    vectors = sessions.frame.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=cluster_count, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def fit_virtual_sensor(
    messages: DataFrame,
    target: str = FUEL_RATE,
    input_signals: Sequence[str] = (SPEED, ENGINE_SPEED, THROTTLE),
    holdout_interval_seconds: int = 300,
) -> DataFrame:
    """Predict the `target` signal's mean per session and minute from the means of other signals.

    Fits a quadratic ridge regression in one pass. Minutes within a session are correlated, so whole
    sessions are held out: those whose first minute is a multiple of `holdout_interval_seconds`.
    Returns predictions for the holdout sessions and for all minutes where the target is missing.
    """
    feature_columns = [f"input_{i}" for i in range(len(input_signals))]
    minute_means = (
        filter_valid_measurements(
            filter_series_messages(
                messages.filter(col(SIGNAL).isin(target, *input_signals))
            )
        )
        .groupBy(SESSION, (bucket(TIME, 60) * 60).alias("minute_start"))
        .agg(
            avg(_signal_value(target)).alias("actual_rate"),
            *(
                avg(_signal_value(signal)).alias(name)
                for signal, name in zip(input_signals, feature_columns, strict=True)
            ),
        )
    )
    minute_means = materialize(minute_means.dropna(subset=feature_columns))
    session_starts = minute_means.groupBy(SESSION).agg(
        F.min("minute_start").alias("first_minute")
    )
    is_training = (col("first_minute") % holdout_interval_seconds != 0) & isnotnull(
        "actual_rate"
    )
    clip_bounds = {
        name: percentile_approx(
            when(is_training, _finite_or_null(name)), [0.001, 0.999], 2000
        )
        for name in (*feature_columns, "actual_rate")
    }
    dataset = materialize_with_metrics(
        minute_means.join(session_starts, SESSION), **clip_bounds
    )
    prediction = _fit_quadratic(
        dataset.frame.filter(is_training),
        feature_columns,
        "actual_rate",
        dataset.metrics,
    )
    return dataset.frame.filter(~is_training).select(
        SESSION, "minute_start", "actual_rate", prediction.alias("predicted_rate")
    )


def _fit_quadratic(
    training: DataFrame, feature_columns: Sequence[str], label: str, clip_bounds: dict
) -> Column:
    """Fit the model and return it as a Column. Values are clipped to limit the effect of spikes."""
    if any(bounds is None for bounds in clip_bounds.values()):
        return lit(0.0)

    def clip(name: str) -> Column:
        low, high = clip_bounds[name]
        return greatest(lit(low), least(lit(high), col(name)))

    def min_max_scale(name: str) -> Column:
        low, high = clip_bounds[name]
        return (clip(name) - low) / ((high - low) or 1.0)

    linear_terms = [min_max_scale(name) for name in feature_columns]
    terms = [
        *linear_terms,
        *(a * b for a, b in combinations_with_replacement(linear_terms, 2)),
    ]
    examples = training.select(
        array_to_vector(array(*terms)).alias("features"),
        min_max_scale(label).alias("label"),
    )
    model = LinearRegression(regParam=1e-4, solver="normal").fit(examples)
    scaled_prediction = sum(
        (
            float(weight) * term
            for weight, term in zip(model.coefficients, terms, strict=True)
        ),
        lit(model.intercept),
    )
    low, high = clip_bounds[label]
    return low + scaled_prediction * ((high - low) or 1.0)


def _signal_value(signal: str) -> Column:
    return when(col(SIGNAL) == signal, col(VALUE))


def _finite_or_null(name: str) -> Column:
    return when(F.abs(name) < float("inf"), col(name))
