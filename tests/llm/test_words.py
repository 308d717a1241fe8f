import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from signalyard.llm.frames import CHUNK_BYTES, iter_text_chunks
from signalyard.llm.words import letters, non_blanks, tokenize_texts

TEXTS_STRATEGY = st.lists(
    st.text("aAbÉé \t\n\x00\x0b\xa0😀.", max_size=25), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
def test_word_offsets_and_hashes_match_regex_tokenization(texts):
    words = tokenize_texts(texts, non_blanks)
    matches = [match for text in texts for match in re.finditer(r"[^ \t-\r]+", text)]
    word_indices = np.arange(len(matches))
    assert list(zip(*words.offsets(word_indices, word_indices), strict=True)) == [
        m.span() for m in matches
    ]
    normalized_words = [match[0].replace("A", "a") for match in matches]
    assert (
        len(set(normalized_words))
        == len(set(words.hashes))
        == len(set(zip(normalized_words, words.hashes, strict=True)))
    )


def test_letter_tokenization_ignores_case_and_shingles_do_not_span_texts():
    words = tokenize_texts(["Été—ÉTÉ, 42 été", "", "été"], letters)
    assert words.counts.tolist() == [3, 0, 1] and len(set(words.hashes)) == 1
    assert words.shingles(2)[0].tolist() == [0, 1]
    assert words.shingles(2, keep_short=True)[0].tolist() == [0, 1, 3]


def test_chunking_keeps_texts_whole_and_replaces_invalid_utf8():
    texts = pa.array([b"a" * CHUNK_BYTES, None, b"b\xff", b"c" * 2 * CHUNK_BYTES, b"d"])
    chunks = list(iter_text_chunks(texts))
    assert [row_slice for row_slice, _ in chunks] == [
        slice(0, 1),
        slice(1, 4),
        slice(4, 5),
    ]
    assert chunks[1][1][:2] == ["", "b�"]
