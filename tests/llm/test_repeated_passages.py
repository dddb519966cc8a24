from itertools import groupby

import pytest

from crawlframe.llm.queries import documents_without_repeats
from crawlframe.llm.queries_sql import REPEATED_WORD_COUNTS
from crawlframe.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    query_corpus,
    executed_plan,
    random_text,
    table,
)
from tests.support.compare import assert_same_rows, rows


def reference_deduplicate_passages(docs, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = (
            start
            for start in starts
            if first_doc_ids[tuple(words[start : start + window])] < doc_id
        )
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        cleaned_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        ).decode()
        yield doc_id, len(words), len(removed_positions), [
            {"start": span[0], "end": span[-1] + 1} for span in spans
        ], cleaned_text


def test_sample_matches_sql_and_scans_text_once(spark, sample_dir):
    result = documents_without_repeats(spark, sample_dir)
    assert executed_plan(result).count("FileScan") == 1
    assert_same_rows(result, query_corpus(sample_dir, REPEATED_WORD_COUNTS))


@pytest.mark.parametrize(("window", "first_length"), [(11, 2), (8, 4), (9, 20), (1, 1)])
def test_matches_brute_force_on_highly_repetitive_text(
    spark, chance, window, first_length
):
    docs = [
        (chance.randrange(-500, 500), random_text(chance, chance.randrange(40), 2))
        for _ in range(150)
    ]
    cleaned = remove_repeated_passages(
        table(spark, "documents", docs), window, first_length, block_bytes=500
    )
    assert rows(cleaned) == rows(reference_deduplicate_passages(docs, window))


def test_edge_case_rows_and_window_boundaries(spark, chance):
    passage = random_text(chance, 60).split()
    unique_text = random_text(chance, 70)
    docs = [
        (None, " ".join(passage)),
        (100, " ".join(passage)),
        (100, " ".join(passage)),
        (101, " ".join(passage[:49])),
        (102, " ".join(passage[49:])),
        (103, "before\t" + "\r\n ".join(passage[5:55]) + " after"),
        (104, " ".join(passage).upper()),
        (105, f"{unique_text} {unique_text}"),
        *[
            (200 + i, f"{random_text(chance, 3)} {' '.join(passage)}")
            for i in range(300)
        ],
        *enumerate(EDGE_CASE_TEXTS * 2),
    ]
    cleaned = rows(
        remove_repeated_passages(
            with_conflicting_columns(table(spark, "documents", docs))
        )
    )
    assert cleaned == rows(reference_deduplicate_passages(docs, 50))
    assert [(row[0], row[2]) for row in cleaned if row[2] and row[0] < 200] == [
        (15, 30_000),
        (103, 50),
    ]


def test_empty_input_and_null_text(spark):
    assert remove_repeated_passages(table(spark, "documents", [])).collect() == []
    assert rows(remove_repeated_passages(table(spark, "documents", [(1, None)]))) == [
        (1, 0, 0, [], "")
    ]
