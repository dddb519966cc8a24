import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crawlframe.llm import token_ids
from crawlframe.llm.queries import TOKENIZER_FILE, tokenized_documents
from crawlframe.llm.token_files import TokenFile, read_token_files, write_token_files
from crawlframe.llm.token_ids import TextEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, table
from tests.support.compare import rows

FRAGMENTS = [
    *" \n\n\t\r.,'aZ1é漢\x00\x1c\x7f\x85\xa0\u1680\u2003\u3000 ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizers(name=TOKENIZER_FILE):
    return Tokenizer.from_file(tokenizer_file(name)), TextEncoder(
        Path(tokenizer_file(name)).read_text("utf-8")
    )


def reference_token_ids(text, name=TOKENIZER_FILE):
    return [*tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=500)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    ids, end_offsets = tokenizers(name)[1].encode(
        pa.array(texts, pa.string()), end_id=0
    )
    assert [part.tolist() for part in np.split(ids, end_offsets)] == [
        *[reference_token_ids(text, name) for text in texts],
        [],
    ]


def test_cache_pressure_and_long_pieces_do_not_change_token_ids(monkeypatch, chance):
    monkeypatch.setattr(token_ids, "_SLOTS", 4)
    monkeypatch.setattr(token_ids, "_MAX_ID_BYTES", 2000)
    encoder = TextEncoder(Path(tokenizer_file()).read_text("utf-8"))
    for _ in range(300):
        text = " ".join(
            "z" * chance.randrange(28) + chance.choice("ab\x00") for _ in range(5)
        )
        assert encoder.encode(pa.array([text]), end_id=0)[
            0
        ].tolist() == reference_token_ids(text)


def test_sample_round_trip_matches_reference_tokenizer(spark, sample_dir, sample_docs):
    encoded = sorted(
        (doc["doc_id"], reference_token_ids(doc["text"])) for doc in sample_docs
    )
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (i, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (i, ids), start in zip(encoded, offsets)
    ]
    assert rows(tokenized_documents(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip_and_support_random_access(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = [
        (None, "no id"),
        (-1, "! is id 0!"),
        (-1, "! is id 0!"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    manifest_df = write_token_files(
        with_conflicting_columns(table(spark, "documents", docs)),
        str(tmp_path),
        tokenizer_file(),
        8,
    )
    actual = read_token_files(manifest_df).orderBy("start").collect()
    expected = [(doc_id, reference_token_ids(text)) for doc_id, text in docs]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == list(
        accumulate([row.n_tokens for row in actual[:-1]], initial=0)
    )

    files = [TokenFile(row.path) for row in manifest_df.orderBy("shard").collect()]
    baseline_bytes = pa.total_allocated_bytes()
    sequences = [file[i] for file in files for i in range(len(file))]
    assert len(files) > 1 and pa.total_allocated_bytes() <= baseline_bytes
    assert {
        (len(ids), len(mask), ids.dtype.itemsize) for ids, mask, _ in sequences
    } == {(8, 8, 2)}
    unpadded = np.concatenate([ids[mask.to_pylist()] for ids, mask, _ in sequences])
    assert unpadded.tolist() == [
        token for _, text in docs for token in reference_token_ids(text)
    ]


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    manifest_df = write_token_files(
        table(spark, "documents", []), str(tmp_path), tokenizer_file()
    )
    assert read_token_files(manifest_df).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, "documents", [(1, "x")]), str(tmp_path), tokenizer_file()
        )
