"""Shard assignment by jump consistent hashing, implemented with native column expressions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A key seeds a
pseudorandom sequence of forward jumps, and its shard is the last jump target below the shard count.
Adding a shard therefore moves an even share of the keys to it and leaves all other keys in place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    expr,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from signalyard.columns import column
from signalyard.llm.frames import let
from signalyard.operators.ordering import with_position

MAX_SHARDS = 1 << 20

# Multiplier of the paper's linear congruential generator (modulo 2^64).
_MULTIPLIER = 2862933555777941757
_UINT32_MASK = (1 << 32) - 1
# Split into halves, with a signed low half, so products with 32-bit values cannot overflow a long.
_MULTIPLIER_LOW = (_MULTIPLIER & _UINT32_MASK) - (1 << 32)
_MULTIPLIER_HIGH = (_MULTIPLIER - _MULTIPLIER_LOW) >> 32
# A key makes ln(num_shards) jumps on average. The probability of exceeding this cap is below 1e-40.
_MAX_JUMPS = 96
# The first integer coprime with `n`, searching upward from the golden section of `n`. This stride
# visits each of the n slots exactly once and spreads consecutive rows far apart.
_GOLDEN_RATIO_STRIDE_SQL = """
    aggregate(sequence(bigint(0.381966 * n + 0.5), bigint(0.381966 * n) + 128), bigint(NULL),
        (found, stride) -> CASE WHEN found IS NOT NULL THEN found
            WHEN aggregate(sequence(1, 96), array(n, stride),
                (pair, step) -> if(pair[1] = 0, pair, array(pair[1], pair[0] % pair[1])))[0] = 1
            THEN stride END)"""


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit seed, matching the paper's implementation."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")

    def build_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "stop": next_shard}
        return struct(
            *(field.cast("long").alias(name) for name, field in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        low_product = state.low * _MULTIPLIER_LOW + 1
        cross_terms = (state.high * _MULTIPLIER_LOW).bitwiseAND(_UINT32_MASK) + (
            state.low * _MULTIPLIER_HIGH
        ).bitwiseAND(_UINT32_MASK)

        def build_next_state(high: Column) -> Column:
            jump_factor = lit(float(1 << 31)) / (shiftright(high, 1) + 1)
            return build_state(
                high,
                low_product.bitwiseAND(_UINT32_MASK),
                state.stop,
                (state.stop + 1) * jump_factor,
            )

        next_state = let(
            (shiftright(low_product, 32) + cross_terms).bitwiseAND(_UINT32_MASK),
            build_next_state,
        )
        return when(state.stop < num_shards, next_state).otherwise(state)

    initial_state = build_state(
        shiftrightunsigned(seed, 32), seed.bitwiseAND(_UINT32_MASK), lit(0), lit(0)
    )
    steps = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    return aggregate(steps, initial_state, jump).shard.cast("int")


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys equal as strings share a shard, as do nulls."""
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(
    docs: DataFrame, num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, the row's contiguous, zero-based index within its shard.

    The shard depends only on the key and the shard count. Slots are derived from a second hash of
    the key, which randomizes the order within a shard, and are numbered per range rather than by
    one task per shard. All rows are preserved regardless of their text. Rows with duplicate or null
    keys share a shard and are spread evenly across it in an unspecified order. Empty input produces
    empty output.
    """
    key = column(key_col).cast("string")
    keyed_df = docs.select(
        struct(*map(column, docs.columns)).alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        xxhash64(lit("slot"), key).alias("draw"),
        key.alias("key"),
    )
    positioned_df = with_position(keyed_df, ["shard", "draw", "key"])
    # One row per shard, so the broadcast is bounded by MAX_SHARDS rows.
    shard_stats_df = positioned_df.groupBy("shard").agg(
        F.min("position").alias("first"), count("*").alias("n")
    )
    shard_strides_df = shard_stats_df.withColumn(
        "stride", expr(_GOLDEN_RATIO_STRIDE_SQL)
    )
    rank = (col("position") - col("first")).cast("decimal(19, 0)")
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    return positioned_df.join(broadcast(shard_strides_df), "shard").select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        (rank * col("stride") % col("n")).cast("long").alias("slot"),
    )
