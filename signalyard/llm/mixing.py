"""Resample a corpus to target mixture weights using entropy balancing.

Among all sampling rates that give each group (source, language, etc.) its target word count, those
closest to the base rates in relative entropy are

    rate = min(max_rate, base * exp(sum of the Lagrange multipliers of the document's groups)).

The multipliers minimise the convex dual (Hainmueller, "Entropy Balancing for Causal Effects",
2012). They are found by Newton's method, with Spark aggregating the gradient and Hessian each step.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from signalyard.columns import column
from signalyard.llm.frames import unique_column_name
from signalyard.sources.scratch import materialize

# A mapping from group value to weight, or a function that returns the weights for a list of values
# (sorted by code point, nulls last).
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Maximum number of group totals or Hessian entries that the solver collects to the driver.
MAX_TERMS = 1_000_000

_BLOCK_ROWS = 256
_TOLERANCE = 1e-7
_MAX_STEPS = 100
_RIDGE = 1e-4


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def compute_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_rate: float
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess over a group's `max_rate` cap."""
    caps = max_rate * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        words_per_weight = (
            (total - caps[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        targets = np.where(is_capped, caps, weights * words_per_weight)
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str, Weights],
    *,
    total_share: float = 1.0,
    max_rate: int = 2,
    base_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Add each document's word count (`size`), sampling `rate` and integer number of `copies`.

    `weights` maps one or more columns to the weights of their values, cast to string. For each
    column, `total_share` of the corpus word count is allocated across its values. `<column>_size`
    and `<column>_target` hold the original and target word counts of the row's group. No document
    is sampled more than `max_rate` times. `base_col` optionally names a column of positive base
    rates, such as quality scores, that the final rates stay close to.

    Null is treated as its own group, and values without a weight are not sampled. Null text has
    zero words, and a null base rate defaults to 1. Rows with the same id, text and groups get the
    same number of copies, and results are deterministic regardless of partitioning. Empty input
    gives empty output. Raises ValueError if the targets are infeasible.
    """
    group_cols = [column(name).cast("string") for name in weights]
    base_rate = (
        coalesce(column(base_col).cast("double"), lit(1.0)) if base_col else lit(1.0)
    )
    key_cols = [column(id_col), column(text_col), *group_cols]
    digest = xxhash64(
        lit(seed), base_rate, *key_cols, *(key_col.isNull() for key_col in key_cols)
    )
    join_key = struct(column(id_col).alias("id"), digest.alias("digest"))
    group_names = [f"group_{n}" for n in range(len(group_cols))]
    sampling_units = materialize(
        docs.groupBy(
            join_key.alias("unit"),
            word_count(column(text_col)).alias("size"),
            base_rate.alias("base"),
            *(
                group.alias(name)
                for group, name in zip(group_cols, group_names, strict=True)
            ),
        ).agg(count("*").alias("rows"))
    ).withColumn("words", col("size") * col("rows"))
    strata = materialize(
        sampling_units.groupBy("base", *group_names).agg(
            F.sum("words").alias("words"), count("*").alias("units")
        )
    )
    constraints = _MarginalConstraints.of(
        strata, list(weights.values()), total_share, max_rate
    )
    rates_df = constraints.rated(sampling_units, _solve_dual(strata, constraints))

    group_total_cols = {
        f"{name}_{metric}": f"{metric}_{n}"
        for n, name in enumerate(weights)
        for metric in ("size", "target")
    }
    output_cols = {
        "size": "size",
        "rate": "rate",
        "copies": "copies",
    } | group_total_cols
    plan_col = unique_column_name(docs, "_plan")
    unit_col = unique_column_name(docs, "_unit")
    fields = [col(source).alias(name) for name, source in output_cols.items()]
    plan_df = _round_rates(rates_df, list(group_total_cols.values())).select(
        struct("unit", *fields).alias(plan_col)
    )
    # Compute the join key before the join, so that text is shuffled only if the caller selects it.
    joined = docs.withColumn(unit_col, join_key).join(
        plan_df, col(unit_col) == col(plan_col).unit
    )
    return joined.withColumns({name: col(plan_col)[name] for name in output_cols}).drop(
        plan_col, unit_col
    )


def mix_documents(
    docs: DataFrame, weights: Mapping[str, Weights], **options
) -> DataFrame:
    """Repeat each document by its `copies` from `plan_mix`, keeping the input columns."""
    payload_col = unique_column_name(docs, "_row")
    required_cols = {
        *weights,
        options.get("id_col", "doc_id"),
        options.get("text_col", "text"),
    }
    required_cols.add(options.get("base_col"))
    passthrough_cols = [name for name in docs.columns if name not in required_cols]
    packed = docs.select(
        *(column(name) for name in docs.columns if name in required_cols),
        struct(lit(0).alias(payload_col), *map(column, passthrough_cols)).alias(
            payload_col
        ),
    )
    plan_df = plan_mix(packed, weights, **options)
    repeated = plan_df.withColumn(
        "copies", explode(array_repeat(lit(0), col("copies")))
    )
    return repeated.select(
        *(
            (
                col(payload_col)[name].alias(name)
                if name in passthrough_cols
                else column(name)
            )
            for name in docs.columns
        )
    )


@dataclass(frozen=True)
class _MarginalConstraints:
    """Target word counts, as one table per column. `index_<n>` numbers groups across all tables."""

    tables: list[pa.Table]
    targets: np.ndarray
    max_rate: int

    @classmethod
    def of(
        cls,
        strata: DataFrame,
        weights: list[Weights],
        total_share: float,
        max_rate: int,
    ):
        tables, offset = [], 0
        for n, weight_spec in enumerate(weights):
            totals = _collect_totals(
                strata.groupBy(f"group_{n}").agg(
                    F.sum("words").alias(f"size_{n}"),
                    F.sum("units").alias(f"units_{n}"),
                )
            ).sort_by(f"group_{n}")
            values, sizes = (
                totals[f"group_{n}"].to_pylist(),
                totals[f"size_{n}"].to_numpy(),
            )
            group_weights = (
                weight_spec(values)
                if callable(weight_spec)
                else [weight_spec.get(v, 0) for v in values]
            )
            if any(not weight >= 0 for weight in group_weights):
                raise ValueError("weights can't be negative")
            targets = compute_capped_targets(
                sizes,
                np.array(group_weights, float),
                total_share * sizes.sum(),
                max_rate,
            )
            indexes = np.arange(offset, offset := offset + len(values))
            totals = totals.append_column(f"target_{n}", pa.array(targets))
            tables.append(totals.append_column(f"index_{n}", pa.array(indexes)))
        targets = [table[f"target_{n}"].to_numpy() for n, table in enumerate(tables)]
        return cls(tables, np.concatenate(targets), max_rate)

    def rated(self, df: DataFrame, multipliers: np.ndarray) -> DataFrame:
        """Add the group totals, the capped sampling `rate` and the uncapped rate (`wish`)."""
        uncapped_rate = greatest("base", lit(0.0))
        factors = np.where(self.targets > 0, np.exp(multipliers), 0.0)
        for n, table in enumerate(self.tables):
            group_factors = pa.array(factors[table[f"index_{n}"].to_numpy()])
            # Safe to broadcast: `_collect_totals` enforces a limit of MAX_TERMS rows.
            lookup = df.sparkSession.createDataFrame(
                table.append_column(f"factor_{n}", group_factors)
            )
            lookup = broadcast(lookup.withColumnRenamed(f"group_{n}", f"value_{n}"))
            df = df.join(lookup, col(f"group_{n}").eqNullSafe(col(f"value_{n}")))
            uncapped_rate *= col(f"factor_{n}")
        return df.withColumns(
            {
                "wish": uncapped_rate,
                "rate": least(uncapped_rate, lit(float(self.max_rate))),
            }
        )


@dataclass(frozen=True)
class _DualState:
    """The dual objective, expected words per group and sparse Hessian at given multipliers."""

    value: float
    words: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvatures: np.ndarray


def _collect_totals(totals: DataFrame) -> pa.Table:
    table = totals.limit(MAX_TERMS + 1).toArrow()
    if table.num_rows > MAX_TERMS:
        raise ValueError(
            f"the weighted columns have over {MAX_TERMS} values or pairs of values"
        )
    return table


def _evaluate_dual(
    strata: DataFrame, constraints: _MarginalConstraints, multipliers: np.ndarray
) -> _DualState:
    index_cols = [col(f"index_{n}") for n in range(len(constraints.tables))]
    index_pairs = [
        struct(i.alias("i"), j.alias("j")) for i in index_cols for j in index_cols
    ]
    expected_words = col("words") * col("rate")
    log_excess = log(greatest(col("wish") / constraints.max_rate, lit(1.0)))
    totals = _collect_totals(
        constraints.rated(strata, multipliers)
        .select("*", inline(array(*index_pairs)))
        .groupBy("i", "j")
        .agg(
            F.sum(expected_words).alias("taken"),
            F.sum(when(log_excess <= _TOLERANCE, expected_words).otherwise(0.0)).alias(
                "curvature"
            ),
            F.sum(expected_words * (1 + log_excess)).alias("potential"),
        )
    ).sort_by([("i", "ascending"), ("j", "ascending")])
    i, j, expected_words, curvatures, potentials = (
        values.to_numpy() for values in totals.columns
    )
    objective = (
        potentials[i == j].sum() / len(index_cols) - multipliers @ constraints.targets
    )
    return _DualState(objective, expected_words[i == j], i, j, curvatures)


def _solve_dual(strata: DataFrame, constraints: _MarginalConstraints) -> np.ndarray:
    """Find the multipliers that meet every target, using Newton's method with a line search."""
    multipliers = np.zeros(len(constraints.targets))
    step_size = 1.0
    if not constraints.targets.any():
        return multipliers
    dual = _evaluate_dual(strata, constraints, multipliers)
    for _ in range(_MAX_STEPS):
        shortfall = constraints.targets - dual.words
        if (abs(shortfall) <= _TOLERANCE * constraints.targets).all():
            return multipliers
        step = step_size * _newton_step(dual, shortfall)
        # Damp positive steps: rates grow exponentially, so a full step would overshoot.
        trial_multipliers = multipliers + np.where(
            step > 0, np.log1p(abs(step)), np.maximum(step, -4)
        )
        trial_dual = _evaluate_dual(strata, constraints, trial_multipliers)
        if trial_dual.value <= dual.value + 1e-12 * constraints.targets.sum():
            multipliers = trial_multipliers
            dual = trial_dual
            step_size = min(1.0, 4 * step_size)
        else:
            step_size /= 4
    raise ValueError(
        "the targets can't all be met with these documents and this max_rate"
    )


def _newton_step(dual: _DualState, shortfall: np.ndarray) -> np.ndarray:
    """Solve Hessian * step = shortfall by conjugate gradients, preconditioned by group words."""
    preconditioner = np.maximum(dual.words, 1e-9)
    step = np.zeros(len(shortfall))
    residual = shortfall.copy()
    direction = residual / preconditioner
    initial_norm = norm = residual @ direction
    for _ in range(10 * math.isqrt(len(shortfall)) + 50):
        hessian_product = np.bincount(
            dual.rows, dual.curvatures * direction[dual.columns], len(step)
        )
        hessian_product += _RIDGE * preconditioner * direction
        step_size = norm / (direction @ hessian_product)
        step += step_size * direction
        residual -= step_size * hessian_product
        previous_norm = norm
        norm = residual @ (residual / preconditioner)
        if norm <= 1e-16 * initial_norm:
            break
        direction = residual / preconditioner + norm / previous_norm * direction
    return step


def _round_rates(rates_df: DataFrame, group_total_cols: list[str]) -> DataFrame:
    """Add `copies` by hash-partitioning each group into small blocks and rounding per block."""
    index_cols = [name for name in rates_df.columns if name.startswith("index_")]
    min_group_units = array_min(array(*(f"units_{n}" for n in range(len(index_cols)))))
    block = pmod(col("unit").digest, ceil(min_group_units / _BLOCK_ROWS))
    blocks_df = rates_df.select(
        "unit",
        "size",
        "words",
        F.round("rate", 6).alias("rate"),
        (pmod(xxhash64(col("unit").digest), 1 << 40) / (1 << 40)).alias("draw"),
        xxhash64(block, *index_cols).alias("block"),
        lit(0).alias("copies"),
        *group_total_cols,
    )
    return blocks_df.groupBy("block").applyInArrow(_round_block, blocks_df.schema)


def _round_block(block: pa.Table) -> pa.Table:
    """Round rates stochastically, longest document first, tracking the block's target word count.

    Later documents compensate for the rounding error of earlier ones. A random draw is overridden
    if the remaining documents could not compensate for it.
    """
    block = block.sort_by([("words", "descending"), ("draw", "ascending")])
    words, rates, draws = (block[name].to_numpy() for name in ("words", "rate", "draw"))
    copies = np.floor(rates).astype(np.int32)
    fractions = rates - copies
    remaining_target = remaining_expected = float(words @ fractions)
    available_words = int(words[fractions > 0].sum())
    for n in np.flatnonzero(fractions):
        size = int(words[n])
        fraction = float(fractions[n])
        available_words -= size
        probability = (
            fraction * remaining_target / remaining_expected
            if size and remaining_expected > 0
            else fraction
        )
        round_up_error = max(
            size - remaining_target, remaining_target - size - available_words, 0
        )
        round_down_error = max(-remaining_target, remaining_target - available_words, 0)
        if (
            round_up_error < round_down_error
            or round_up_error == round_down_error
            and draws[n] < probability
        ):
            copies[n] += 1
            remaining_target -= size
        remaining_expected -= size * fraction
    return block.set_column(
        block.column_names.index("copies"), "copies", pa.array(copies)
    )
