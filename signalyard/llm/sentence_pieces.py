"""SentencePiece encoding with a per-task cache of text chunks, and decoding of ids back to text.

SentencePiece replaces each space with a marker. In most vocabularies no piece spans a word and the
marker that follows it, so a text can be split there without changing its token ids. A chunk is
therefore a run of markers plus the following word. Each task caches the chunks it has seen,
segments only the new ones, and assembles each text's ids from the cache by position.

The cache is task-local rather than cluster-wide because shuffling a word costs more than segmenting
it again. As a result, texts stay in their partitions and frequent words cannot become hot keys.
"""

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from signalyard.columns import column
from signalyard.llm.frames import iter_text_chunks
from signalyard.llm.words import concat_ranges

MAX_MODEL_BYTES = 64 << 20
MAX_CACHE_BYTES = 64 << 20

_SPACE_MARKER = "▁"
_MARKED_WORD = re.compile(f"{_SPACE_MARKER}+[^{_SPACE_MARKER}]*|[^{_SPACE_MARKER}]+")
_WHOLE_TEXT = re.compile(".+", re.DOTALL)
_WORD_BOUNDARY_CROSSING = re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}")
# A serialized `normalizer_spec` with no character map, dummy prefix or trimming. Appending it to a
# model overrides those fields, which gives a processor for already normalized text.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# Python memory overhead per cache entry, excluding its characters and token ids.
_CACHE_ENTRY_BYTES = 160
_TEXTS_PER_OUTPUT_BATCH = 128


@dataclass(frozen=True)
class PieceModel:
    """The contents of a SentencePiece `.model` file, serialized with each task."""

    content: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "PieceModel":
        """Load a model by absolute path, or by name from `directory` (default: TOKENIZER_DIR)."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.stat().st_size > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large for a SentencePiece model")
        return cls(path.read_bytes())

    def processor(self, normalizing: bool = True):
        """Create a `SentencePieceProcessor` for this model."""
        import sentencepiece

        content = self.content if normalizing else self.content + _NO_NORMALIZATION
        return sentencepiece.SentencePieceProcessor(model_proto=content)


class ChunkCache:
    """A cache of token ids by chunk that is cleared when it exceeds `byte_limit`.

    If any piece in the model spans a word and the next marker, each whole text is a single chunk.
    """

    def __init__(self, model: PieceModel, byte_limit: int = MAX_CACHE_BYTES):
        self._normalizer = model.processor()
        self._segmenter = model.processor(normalizing=False)
        pieces = self._segmenter.id_to_piece(
            list(range(self._segmenter.get_piece_size()))
        )
        is_separable = _SPACE_MARKER in pieces and not any(
            map(_WORD_BOUNDARY_CROSSING.search, pieces)
        )
        self._chunk = _MARKED_WORD if is_separable else _WHOLE_TEXT
        self._byte_limit = byte_limit
        self.segmented = 0
        self._clear()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._byte_count > self._byte_limit:
            self._clear()
        chunks = [
            self._chunk.findall(self._normalizer.normalize(text)) for text in texts
        ]
        entries = np.fromiter(
            map(self._entries.__getitem__, chain.from_iterable(chunks)), np.int64
        )
        self._segment_new_chunks()
        starts = self._bounds[entries]
        lengths = self._bounds[entries + 1] - starts
        ids = self._ids[np.repeat(starts, lengths) + concat_ranges(lengths)]
        offsets = np.append(0, np.cumsum(lengths))[np.cumsum([0, *map(len, chunks)])]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _clear(self) -> None:
        # The token ids of entry i are _ids[_bounds[i]:_bounds[i + 1]].
        self._entries: dict[str, int] = defaultdict(count().__next__)
        self._ids, self._bounds = np.empty(0, np.int32), np.zeros(1, np.int64)
        self._byte_count = 0

    def _segment_new_chunks(self) -> None:
        new_count = len(self._entries) + 1 - len(self._bounds)
        if not new_count:
            return
        new_chunks = list(islice(reversed(self._entries), new_count))[::-1]
        encoded = self._segmenter.encode(new_chunks, num_threads=1)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.cumsum(list(map(len, encoded)))
        )
        self._ids = np.append(self._ids, ids)
        self._byte_count += (
            _CACHE_ENTRY_BYTES * new_count + 2 * sum(map(len, new_chunks)) + ids.nbytes
        )
        self.segmented += new_count


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    *,
    add_start: bool = False,
    add_end: bool = False,
    text_col: str = "text",
    cache_bytes: int = MAX_CACHE_BYTES,
) -> DataFrame:
    """Add `ids`, the token ids that SentencePiece produces for the whole text without sampling.

    `add_start` and `add_end` add the model's BOS and EOS ids. Null text is treated as empty and
    gets only those ids. All rows are preserved and encoded independently, and empty input produces
    empty output. `cache_bytes` limits the size of each task's cache and does not affect the result.
    """
    processor = model.processor()
    prefix_ids = [processor.bos_id()] * add_start
    suffix_ids = [processor.eos_id()] * add_end
    if -1 in prefix_ids + suffix_ids:
        raise ValueError("the model has no id for the start or the end of a text")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = ChunkCache(model, cache_bytes)
        for texts in batches:
            for _, sub_batch in iter_text_chunks(texts):
                yield _add_boundary_ids(cache.encode(sub_batch), prefix_ids, suffix_ids)

    text = column(text_col).cast("string")
    return docs.withColumn("ids", arrow_udf(encode, "array<int>")(text))


def decode_pieces(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add `decoded`, the text that SentencePiece produces for each array of token ids.

    BOS and EOS ids are omitted. The result is null if the array is null or contains a null or
    out-of-vocabulary id. All rows are preserved, and empty input produces empty output.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        vocab_size = processor.get_piece_size()

        def decode_ids(ids: pa.Array | None) -> str | None:
            token_ids = (
                np.array([-1]) if ids is None else pc.fill_null(ids, -1).to_numpy()
            )
            is_valid = ((token_ids >= 0) & (token_ids < vocab_size)).all()
            return processor.decode(token_ids.tolist()) if is_valid else None

        for id_lists in batches:
            for start in range(0, len(id_lists), _TEXTS_PER_OUTPUT_BATCH):
                sub_batch = id_lists.slice(start, _TEXTS_PER_OUTPUT_BATCH)
                yield pa.array(
                    (decode_ids(ids.values) for ids in sub_batch), pa.string()
                )

    ids = column(ids_col).try_cast("array<int>")
    return df.withColumn("decoded", arrow_udf(decode, "string")(ids))


def _add_boundary_ids(
    id_lists: pa.ListArray, prefix_ids: list[int], suffix_ids: list[int]
) -> pa.ListArray:
    """Prepend `prefix_ids` and append `suffix_ids` to every list. Each may hold at most one id."""
    offsets = id_lists.offsets.to_numpy()
    ids = id_lists.values.to_numpy()
    for boundary_ids, offset_slice in (
        (prefix_ids, slice(None, -1)),
        (suffix_ids, slice(1, None)),
    ):
        if boundary_ids:
            ids = np.insert(ids, offsets[offset_slice], boundary_ids)
            offsets = offsets + np.arange(len(offsets), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, ids)
