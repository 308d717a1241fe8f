"""Rank sessions by their deviation from the fleet baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    percentile_approx,
    struct,
)

from signalyard.columns import SESSION, SIGNAL, TIME, VALUE
from signalyard.functions.text import as_number
from signalyard.functions.times import valid_time
from signalyard.operators.catalog import deduplicate_catalog, numeric_size
from signalyard.operators.ordering import with_position
from signalyard.operators.series import FAILED_SENSOR_VALUE
from signalyard.sources.scratch import materialize, materialize_with_metrics

# Session count at which a firmware's baseline and the fleet baseline have equal weight.
_PEER_PRIOR_WEIGHT = 10
_FLEET_PEER_GROUP = ""

# Each feature has a name, a peer group, an observed value, the direction that is anomalous, the
# minimum meaningful difference, and a confidence weight.
_FEATURE_COLUMNS = "(trait, peers, observed, direction, least_unit, certainty)"
# Down-weight quartiles based on only one or two readings, since they may be spikes.
_CONFIDENCE_SQL = "pow(readings, 4) / (pow(readings, 4) + 256)"
_SIGNAL_FEATURES = (
    f"concat({SIGNAL}, ' is low'), '', levels[0], -1, 1e-9, {_CONFIDENCE_SQL}",
    f"concat({SIGNAL}, ' is high'), '', levels[1], 1, 1e-9, {_CONFIDENCE_SQL}",
)
# Smooth the counts by adding 50, so that one bad row doesn't flag a short session.
_LOGGER_FEATURES = (
    "'bad times', peers, bad_times / (message_count + 50), 1, 1e-2, 1D",
    "'failed sensors', peers, failures / (message_count + 50), 1, 1e-2, 1D",
    "'missing values', peers, blanks / (message_count + 50), 1, 1e-2, 1D",
    "'more messages than declared', peers, (message_count + 50) / (declared + 50), 1, 1e0, 1D",
    "'fewer messages than declared', peers, (message_count + 50) / (declared + 50), -1, 1e-1, 1D",
)

# Distance of a feature beyond the 95th percentile, scaled by the tail's spread (p95 - p75). The
# other terms are floors on the scale: without them a constant tail would inflate tiny differences.
_ANOMALY_SCORE_SQL = """
    nanvl((direction * observed - q[4]) / greatest(
        q[4] - q[3], 0.05 * (q[4] - q[0]), 0.03 * greatest(abs(q[2]), abs(observed)), least_unit
    ), 0D)"""


def rank_anomalies(
    messages: DataFrame, catalog: DataFrame, flag_threshold: float = 5.0
) -> DataFrame:
    """Return every session with its anomaly `score`, `rank` and top `finding`.

    The features are the lower and upper quartile of each numeric signal, plus logger health
    metrics. Each feature's baseline is estimated from its quantiles over all sessions. Logger
    baselines are estimated per firmware and shrunk towards the fleet baseline when the firmware has
    few sessions. A session's score is its highest feature score. The output also includes that
    feature's `observed` and `typical` values, and the number of sessions that have the feature
    (`compared_with`).
    """
    series_stats = materialize(_compute_series_stats(messages))
    entries = deduplicate_catalog(catalog).select(
        col("id").alias(SESSION),
        "vehicle_id",
        "firmware",
        numeric_size().alias("declared"),
    )
    count_columns = ("message_count", "bad_times", "failures", "blanks")
    totals = series_stats.groupBy(SESSION).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    sessions = totals.join(entries, SESSION, "left")
    signals = series_stats.filter(f"{SIGNAL} IS NOT NULL AND readings > 0")
    loggers = sessions.withColumn("peers", coalesce("firmware", lit(_FLEET_PEER_GROUP)))
    features = _unpivot_features(signals, _SIGNAL_FEATURES).union(
        _unpivot_features(loggers, _LOGGER_FEATURES)
    )
    baselines = materialize_with_metrics(_compute_peer_quantiles(features))
    top_findings = (
        features.join(baselines.join_side, ["trait", "peers"])
        .selectExpr(
            "*",
            f"certainty * {_ANOMALY_SCORE_SQL} AS score",
            "trait AS finding",
            "direction * q[2] AS typical",
        )
        .filter("score > 0")
        .groupBy(SESSION)
        .agg(
            F.max(
                struct("score", "finding", "observed", "typical", "compared_with")
            ).alias("worst"),
            count_if(col("score") > flag_threshold).alias("unusual_traits"),
        )
    )
    scored = (
        sessions.join(top_findings, SESSION, "left")
        .select(
            SESSION,
            "vehicle_id",
            "firmware",
            "message_count",
            "worst.*",
            "unusual_traits",
        )
        .fillna({"score": 0.0, "unusual_traits": 0})
        .withColumn("flagged", col("score") > flag_threshold)
    )
    return with_position(materialize(scored), [desc("score"), SESSION], "rank")


def _compute_peer_quantiles(features: DataFrame) -> DataFrame:
    """Compute the quantiles `q` per feature and peer group, shrunk towards the fleet quantiles."""
    quantiles_sql = (
        "percentile_approx(direction * observed, array(.05, .25, .5, .75, .95), 1000)"
    )
    with_fleet_group = features.withColumn(
        "peers", explode(array_distinct(array("peers", lit(_FLEET_PEER_GROUP))))
    )
    peer_quantiles = materialize(
        with_fleet_group.groupBy("trait", "peers").agg(
            expr(f"{quantiles_sql} AS own"), count("*").alias("n")
        )
    )
    fleet_quantiles = peer_quantiles.filter(
        col("peers") == _FLEET_PEER_GROUP
    ).selectExpr("trait", "own AS fleet", "n AS compared_with")
    # The high exponent stops a few faulty sessions from defining their own baseline.
    weight_sql = f"pow(n, 4) / (pow(n, 4) + pow({_PEER_PRIOR_WEIGHT}, 4))"
    shrinkage_sql = (
        f"zip_with(own, fleet, (mine, usual) -> usual + {weight_sql} * (mine - usual))"
    )
    return peer_quantiles.join(fleet_quantiles, "trait").selectExpr(
        "trait", "peers", f"{shrinkage_sql} AS q", "compared_with"
    )


def _compute_series_stats(messages: DataFrame) -> DataFrame:
    parsed = messages.filter(isnotnull(SESSION)).select(
        SESSION,
        SIGNAL,
        valid_time(TIME).alias(TIME),
        as_number(VALUE).alias("number"),
        expr(f"coalesce({VALUE}, '') = '' AS is_blank"),
    )
    reading = nullif("number", lit(FAILED_SENSOR_VALUE))
    return parsed.groupBy(SESSION, SIGNAL).agg(
        count("*").alias("message_count"),
        count_if(isnull(TIME)).alias("bad_times"),
        count_if(col("number") == FAILED_SENSOR_VALUE).alias("failures"),
        count_if("is_blank").alias("blanks"),
        count(reading).alias("readings"),
        # Use quartiles rather than min/max, so that a single spike doesn't flag a session.
        percentile_approx(reading, [0.25, 0.75], 100).alias("levels"),
    )


def _unpivot_features(df: DataFrame, feature_exprs: tuple[str, ...]) -> DataFrame:
    stack_sql = (
        f"stack({len(feature_exprs)}, {', '.join(feature_exprs)}) AS {_FEATURE_COLUMNS}"
    )
    return df.selectExpr(SESSION, stack_sql).filter(isnotnull("observed"))
