"""The signal name hash, used as the lake's partition key."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from signalyard.columns import quoted

# Seed of Scala's string hash, and the published MurmurHash3 constants.
_SEED = 0xF7CA7FD2
_BLOCK_FACTORS = (0xCC9E2D51, 0x1B873593)
_STATE_INCREMENT = 0xE6546B64
_FINAL_FACTORS = (0x85EBCA6B, 0xC2B2AE35)

_UINT32_MASK = f"{0xFFFFFFFF}L"


def signal_hash(name_col: str) -> Column:
    """Return the signed 32-bit MurmurHash3 of a string column's UTF-16 code units; null for null.

    This is the hash that existing lakes use. Spark's built-in `hash` reads UTF-8 with a different
    seed and gives different values. The `aggregate` expression is interpreted (no codegen), so hash
    the distinct names and join the result back, as `operators.partitioning.with_signal_hash` does.
    """
    hex_digits = f"hex(encode(string({quoted(name_col)}), 'UTF-16BE'))"
    blocks = f"regexp_extract_all({hex_digits}, '.{{8}}|.{{4}}', 0)"
    mixed_state = f"(state ^ {_mix_block('cast(conv(block, 16, 10) AS bigint)')})"
    full_block_state = f"(({_rotate_left(mixed_state, 13)} * 5 + {_STATE_INCREMENT}L) & {_UINT32_MASK})"
    merge = (
        f"(state, block) -> if(length(block) = 8, {full_block_state}, {mixed_state})"
    )
    finish = _finalize_hash(f"(state ^ (length({hex_digits}) div 4))")
    return expr(f"aggregate({blocks}, {_SEED}L, {merge}, state -> {finish})")


def _multiply(word: str, factor: int) -> str:
    # With a signed factor the product fits in a bigint, avoiding an overflow error in ANSI mode.
    signed_factor = factor - 2**32 if factor >= 2**31 else factor
    return f"(({word} * {signed_factor}L) & {_UINT32_MASK})"


def _rotate_left(word: str, bits: int) -> str:
    return f"((shiftleft({word}, {bits}) | shiftright({word}, {32 - bits})) & {_UINT32_MASK})"


def _xor_shift(word: str, bits: int) -> str:
    return f"({word} ^ shiftright({word}, {bits}))"


def _mix_block(block: str) -> str:
    return _multiply(
        _rotate_left(_multiply(block, _BLOCK_FACTORS[0]), 15), _BLOCK_FACTORS[1]
    )


def _finalize_hash(word: str) -> str:
    word = _multiply(_xor_shift(word, 16), _FINAL_FACTORS[0])
    word = _multiply(_xor_shift(word, 13), _FINAL_FACTORS[1])
    return f"cast(shiftright(shiftleft({_xor_shift(word, 16)}, 32), 32) AS int)"
