import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from signalyard.llm.queries import piece_round_trip
from signalyard.llm.sentence_pieces import (
    ChunkCache,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.deployment import collect_multiset, frame
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    ";",
    "\t",
    "the",
    "é",
    "😀",
    "\x00",
    "<s>",
]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the vocabulary files")
    return PieceModel.load("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return model.processor()


@pytest.fixture(scope="module", params=[0, 1 << 20])
def table(model, request):
    return ChunkCache(model, request.param)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join)
    )
)
def test_chunked_encoding_matches_whole_text_for_any_cache_state(table, library, texts):
    assert table.encode(texts).to_pylist() == [library.encode(text) for text in texts]


def test_each_distinct_chunk_is_segmented_once(model):
    cache = ChunkCache(model)
    cache.encode(["to be or not to be", "be  be"])
    cache.encode(["not to be", "", "or else"])
    assert cache.segmented == len(["to", "be", "or", "not", " be", "else"])


def test_skips_chunking_when_pieces_cross_word_boundaries(model):
    # Build a synthetic model by rewriting one piece to end in the word-boundary marker.
    patched_model = PieceModel(
        model.content.replace("\n\x04▁t".encode(), "\n\x04t▁".encode(), 1)
    )
    text = "it is what it is"
    processor = patched_model.processor()
    assert "t▁" in processor.encode(text, out_type=str)
    assert ChunkCache(patched_model).encode([text]).to_pylist() == [
        processor.encode(text)
    ]


def test_round_trip_report_matches_sentencepiece(spark, data_dir, library):
    sample_dir = data_dir / "sf0.01"
    expected = Counter()
    for row in pq.read_table(sample_dir / "documents.parquet").to_pylist():
        ids = library.encode(row["text"] or "", add_eos=True)
        digests = digest(" ".join(map(str, ids))), digest(library.decode(ids))
        expected[row["doc_id"], len(ids), *digests] += 1
    result_df = piece_round_trip(spark, str(sample_dir))
    assert collect_multiset(result_df) == expected
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("encode(") == 1


def test_edge_case_rows_round_trip_exactly(spark, model, library):
    docs = edge_case_documents(spark).withColumns(
        {"ids": lit("own"), "decoded": lit("own")}
    )
    result_df = decode_pieces(
        encode_pieces(docs, model, add_start=True, add_end=True), model
    )
    assert_extra_columns_preserved(result_df)
    rows = result_df.select("text", "ids", "decoded").collect()
    assert len(rows) == len(edge_case_rows())
    for text, ids, decoded in rows:
        assert ids == library.encode(text or "", add_bos=True, add_eos=True)
        assert decoded == (text or "")
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_decode_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, model, library
):
    valid_id_lists = [[], [2], [0, 264], [243, 162, 264], [1, 28705, 28705, 2, 264]]
    id_lists = [*valid_id_lists, None, [None], [-1], [32_000], [1 << 40]]
    ids_df = frame(spark, enumerate(id_lists), "n int, ids array<long>")
    decoded = dict(decode_pieces(ids_df, model).select("n", "decoded").collect())
    assert [decoded[n] for n in range(len(id_lists))] == [
        *map(library.decode, valid_id_lists),
        *[None] * 5,
    ]
