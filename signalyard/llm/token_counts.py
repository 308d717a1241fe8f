"""Token counts per field or section, computed from a single encoding of the whole document.

Encoding sections separately gives wrong counts because tokens merge across section boundaries.
Instead, each document is encoded once and its token spans are joined with the section intervals.
Both are in the same row, so the join is a merge of sorted offsets and requires no shuffle.
"""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from signalyard.columns import column
from signalyard.llm.frames import iter_text_chunks, struct_array, with_struct_fields

# How to attribute a token that crosses a boundary: to the section containing its first character,
# to the one containing its last, or to each section in proportion to its share of the characters.
ATTRIBUTION_RULES = ("first", "last", "proportional")
MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's built-in pre-tokenizer overflows its stack on whitespace runs much longer than this.
_LONG_TEXT_THRESHOLD = 200_000

_Spans = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `.tiktoken` rank file or a `.json` tokenizer, serialized with each task."""

    suffix: str
    content: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a file by absolute path, or by name from `directory` (default: TOKENIZER_DIR)."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", "."), name)
        if (
            path.suffix not in (".tiktoken", ".json")
            or path.stat().st_size > MAX_VOCABULARY_BYTES
        ):
            raise ValueError(
                f"{path} is no .tiktoken or .json vocabulary of a usable size"
            )
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> Callable[[str], _Spans]:
        """Build a function that maps a text to the start and end offsets of its tokens.

        Special tokens are treated as plain text.
        """
        build_encoder = (
            _build_rank_encoder if self.suffix == ".tiktoken" else _build_json_encoder
        )
        return build_encoder(self.content)


def line_sections(text: Column) -> Column:
    """Return one section per line, including its line break. Null text has no sections."""
    return consecutive_sections(
        transform(
            regexp_extract_all(text, lit(r"[^\n]*\n|[^\n]+"), 0),
            lambda line: F.length(line),
        )
    )


def field_sections(
    fields: Sequence[Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated fields and one section per field.

    Null fields are treated as empty. Separators do not belong to any section.
    """
    parts = [coalesce(field.cast("string"), lit("")) for field in fields]
    lengths = array(*map(F.length, parts))
    return concat_ws(separator, *parts), consecutive_sections(lengths, len(separator))


def consecutive_sections(lengths: Column, gap: int = 0) -> Column:
    """Build (`skip`, `length`) structs for consecutive sections spaced `gap` code points apart."""
    return transform(
        lengths,
        lambda length, index: struct(
            when(index > 0, gap).otherwise(0).alias("skip"), length.alias("length")
        ),
    )


def attribute_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column,
    rule: str = "first",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_tokens`, `section_tokens` and `crossing_tokens`, the count spanning a boundary.

    `sections` is an array of structs with `skip`, the offset in code points from the end of the
    previous section (negative to overlap it), and `length`. Each section produces a struct of
    `start`, `end` and `tokens`. If the sections cover the text without overlap, their token counts
    sum to `n_tokens` under every rule.

    Null and empty texts have no tokens. A null array has no sections, a null `skip` or `length` is
    treated as 0, and ranges outside the text contain no tokens. All rows are preserved and counted
    independently, and empty input produces empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")

    def attribute(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encode = vocabulary.encoder()
        for texts, section_lists in batches:
            results = [
                _attribute_batch(encode, rule, sub_batch, section_lists[rows])
                for rows, sub_batch in iter_text_chunks(texts)
            ]
            yield pa.concat_arrays(results)

    schema = (
        "n_tokens long, section_tokens array<struct<start: long, end: long, tokens: double>>, "
        "crossing_tokens long"
    )
    normalized_sections = coalesce(
        sections.cast("array<struct<skip: long, length: long>>"), array()
    )
    token_counts = arrow_udf(attribute, schema)(
        column(text_col).cast("string"), normalized_sections
    )
    return with_struct_fields(
        docs, token_counts, ["n_tokens", "section_tokens", "crossing_tokens"]
    )


def _attribute_batch(
    encode: Callable[[str], _Spans],
    rule: str,
    texts: list[str],
    section_lists: pa.ListArray,
) -> pa.Array:
    skips, lengths = (
        field.fill_null(0).to_numpy() for field in section_lists.flatten().flatten()
    )
    list_offsets = section_lists.offsets.to_numpy() - section_lists.offsets[0].as_py()
    boundaries = np.empty((2, len(skips)), np.int64)
    token_counts = np.empty(len(skips))
    total_counts, crossing_counts = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts):
        row_slice = slice(list_offsets[row], list_offsets[row + 1])
        starts, ends = encode(text)
        boundaries[1, row_slice] = np.cumsum(skips[row_slice] + lengths[row_slice])
        boundaries[0, row_slice] = boundaries[1, row_slice] - lengths[row_slice]
        num_started = np.searchsorted(starts, boundaries[:, row_slice])
        num_ended = np.minimum(
            np.searchsorted(ends, boundaries[:, row_slice], "right"), num_started
        )
        tokens_before = (num_started if rule == "first" else num_ended).astype(float)
        is_crossed = num_ended < num_started
        crossing_idx = num_ended[is_crossed]
        if rule == "proportional":
            tokens_before[is_crossed] += (
                boundaries[:, row_slice][is_crossed] - starts[crossing_idx]
            ) / (ends[crossing_idx] - starts[crossing_idx])
        token_counts[row_slice] = tokens_before[1] - tokens_before[0]
        total_counts[row], crossing_counts[row] = len(starts), len(
            set(crossing_idx.tolist())
        )
    section_structs = struct_array(
        start=boundaries[0], end=boundaries[1], tokens=token_counts
    )
    return struct_array(
        n_tokens=total_counts,
        section_tokens=pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), section_structs
        ),
        crossing_tokens=crossing_counts,
    )


def _build_rank_encoder(content: bytes) -> Callable[[str], _Spans]:
    import regex
    import tiktoken

    lines = (line.split(b" ") for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    merge_only_encoding = None
    byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    byte_lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(text: str) -> _Spans:
        nonlocal merge_only_encoding
        if len(text) < _LONG_TEXT_THRESHOLD:
            ids = encoding.encode_to_numpy(text, disallowed_special=())
        else:
            merge_only_encoding = merge_only_encoding or tiktoken.Encoding(
                "pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
            )
            pieces = (match[0] for match in regex.finditer(_PRETOKENIZE_PATTERN, text))
            ids = np.fromiter(
                (
                    token_id
                    for piece in pieces
                    for token_id in merge_only_encoding.encode_ordinary(piece)
                ),
                np.int32,
            )
        ends = np.cumsum(byte_lengths[ids])
        starts = ends - byte_lengths[ids]
        if text.isascii():
            return starts, ends
        # A token may contain part of a multibyte character. Its span covers all those it overlaps.
        char_counts = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return char_counts[starts] - 1, char_counts[ends - 1]

    return encode


def _build_json_encoder(content: bytes) -> Callable[[str], _Spans]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> _Spans:
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
        return starts, ends

    return encode
