import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframe.llm.words import tokenize_texts, slice_text_batches, extend_ngram_hashes

TEXTS = st.lists(
    st.none() | st.text("ab é\n\x00", max_size=40) | st.text("a\x00", max_size=30),
    max_size=8,
)


@given(TEXTS, st.integers(1, 7))
@settings(deadline=None)
def test_ngram_hashes_match_iff_words_match(texts, n):
    words = tokenize_texts(pa.array(texts, pa.string()))
    expected_tokens = [(text or "").encode().split() for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected_tokens))
    ngrams = [
        tuple(tokens[start : start + n])
        for tokens in expected_tokens
        for start in range(len(tokens) - n + 1)
    ]
    hashes = extend_ngram_hashes(words.hashes(), 1, n)[words.fits(n)].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@given(TEXTS)
@settings(deadline=None)
def test_batch_slicing_keeps_rows_intact(texts):
    slices = list(
        slice_text_batches(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], limit=20
        )
    )
    assert (
        all(map(len, slices))
        and [text for batch in slices for text in batch["text"].to_pylist()] == texts
    )
