"""Detect periodic runs: spans of text in which the same word sequence repeats consecutively.

In the matrix that compares each word with every earlier word, a run of period q is a contiguous
sequence of matches on the diagonal at lag q. The matrix is sparse and is computed online, one word
at a time. An earlier occurrence of the word increments the match length for its lag. A mismatch
ends the diagonal, which is emitted as a run if it is long enough.

Scanning all earlier occurrences would be quadratic for texts with few distinct words, such as a
table of digits. Because a run spans at least three periods, each word only needs to search for new
diagonals up to twice the largest power of two that divides its index, and to track those that have
matched for a full period. This finds every run in O(n log n) steps for n words.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when
from pyspark.sql.pandas.types import from_arrow_type

from signalyard.columns import column
from signalyard.llm.frames import map_text_batches, with_struct_fields

# (start index, length, period), all measured in words.
Run = tuple[int, int, int]

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_TYPE = pa.struct({"runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()})
_HASH_BASE, _HASH_PRIME = 1_000_003, (1 << 61) - 1
_DIRECT_COMPARISON_WORDS = 16


def find_periodic_runs(
    docs: DataFrame, *, min_words: int = 6, min_repeats: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add `runs`, sorted by start and period, and `collapsed`, the text with repeats removed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run holds the
    `start`, `length` and smallest `period` of a maximal periodic span with at least `min_words`
    words and `min_repeats` periods. Runs may overlap or be nested in another run's period.
    `collapsed` drops the words after each run's first period and joins the rest with single spaces.

    Null, empty and blank texts have no runs and collapse to an empty string. All rows are preserved
    and processed independently, without a shuffle. Empty input produces empty output.
    """
    if min_repeats < 3:
        raise ValueError("a run must have at least three periods")
    find_runs = partial(_find_and_collapse_runs, min_words, min_repeats)
    result = map_text_batches(
        find_runs, from_arrow_type(_RESULT_TYPE), column(text_col)
    )
    return with_struct_fields(docs, result, _RESULT_TYPE.names)


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there is none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def iter_periodic_runs(
    words: Sequence, min_words: int, min_repeats: int
) -> Iterator[Run]:
    """Yield each periodic run in a sequence as soon as the word that terminates it is read."""
    match_lengths: dict[int, int] = {}
    last_seen = {}
    prev_occurrences = []
    prefix_hashes = _PrefixHashes(words)
    for pos, word in enumerate([*words, None]):
        for lag in tuple(match_lengths) if match_lengths else ():
            if words[pos - lag] == word:
                match_lengths[lag] += 1
            elif (length := match_lengths.pop(lag) + lag) >= max(
                min_words, min_repeats * lag
            ):
                yield pos - length, length, lag
        prev_occurrences.append(prev_pos := last_seen.get(word, -1))
        last_seen[word] = pos
        while pos - prev_pos <= 2 * (pos & -pos) and prev_pos >= pos // 2:
            lag = pos - prev_pos
            if (
                words[prev_pos + 1] == words[prev_pos + 1 - lag]
                and not _is_multiple_of_active_lag(match_lengths, lag)
                and prefix_hashes.may_repeat(prev_pos + 1, lag)
                and (length := _backward_match_length(words, pos, lag)) >= lag
            ):
                match_lengths[lag] = length
            prev_pos = prev_occurrences[prev_pos]


def collapse_repeats(words: Sequence, runs: Sequence[Run]) -> list:
    """Return the words that remain after dropping everything past the first period of each run."""
    collapsed, cursor = [], 0
    for start, stop in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        collapsed += words[cursor:start]
        cursor = max(cursor, stop)
    return [*collapsed, *words[cursor:]]


def _is_multiple_of_active_lag(match_lengths: dict[int, int], lag: int) -> bool:
    """Check if the last `lag` words are whole periods of an active lag, including `lag` itself."""
    return any(
        lag % period == 0 and length >= lag for period, length in match_lengths.items()
    )


def _backward_match_length(words: Sequence, pos: int, lag: int) -> int:
    start = pos
    while start > lag and words[start - 1] == words[start - 1 - lag]:
        start -= 1
    return pos - start + 1


class _PrefixHashes:
    """Rolling prefix hashes that reject a candidate lag in one step, even on a long near match."""

    def __init__(self, words: Sequence):
        self._words, self._hashes = words, [0]

    def may_repeat(self, mid: int, lag: int) -> bool:
        """Return False only if the `lag` words before `mid` differ from those starting at `mid`."""
        words = self._words
        hashes = self._hashes
        prefix_len = min(lag, _DIRECT_COMPARISON_WORDS)
        prefix_matches = (
            words[mid : mid + prefix_len] == words[mid - lag : mid - lag + prefix_len]
        )
        if prefix_len == lag or not prefix_matches:
            return prefix_matches
        for word in words[len(hashes) - 1 : mid + lag]:
            hashes.append((hashes[-1] * _HASH_BASE + hash(word)) % _HASH_PRIME)
        shifted_diff = (hashes[mid] - hashes[mid - lag]) * pow(
            _HASH_BASE, lag, _HASH_PRIME
        )
        return (hashes[mid + lag] - hashes[mid] - shifted_diff) % _HASH_PRIME == 0


def _find_and_collapse_runs(
    min_words: int, min_repeats: int, texts: list[str]
) -> pa.Array:
    results = []
    for text in texts:
        # Unlike str.split(), bytes.split() only splits on ASCII whitespace.
        words = text.encode().split()
        runs = sorted(
            iter_periodic_runs(words, min_words, min_repeats), key=lambda run: run[::2]
        )
        results.append((runs, b" ".join(collapse_repeats(words, runs))))
    return pa.array(results, _RESULT_TYPE)
