"""Read and write token ids as Arrow files of fixed-length sequences that can be memory-mapped for training.

The files use the Arrow IPC file format: a stream of record batches and a footer with their offsets.
Each row is one sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a large vocabulary;
- ``attention_mask``: a fixed-size list of bits, unset only for the padding at the end of a file;
- ``doc_ids`` and ``doc_ends``: the documents that end in this sequence and their exclusive end offsets.

Documents are packed end to end and may span sequences. Every batch in a file except the last has the
same number of rows, so a sequence can be located by integer division.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from crawlframe.llm.corpus import small_batches, write_and_reload
from crawlframe.llm.token_ids import TextEncoder
from crawlframe.llm.words import to_list_array, slice_text_batches
from crawlframe.scaling.ordering import with_running_totals
from crawlframe.scaling.parallel import get_task_count
from crawlframe.scaling.scratch import materialize
from crawlframe.sources.folders import HadoopFolder
from crawlframe.sources.task_files import create_file, open_seekable

SEQUENCES_PER_BATCH = 256


class Sequence(NamedTuple):
    """Zero-copy views of one row's token ids, attention mask and document end offsets."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    doc_ends: np.ndarray


class TokenFile:
    """Random access to the sequences of one file: ``len(file)`` and ``file[n]``."""

    def __init__(self, path: str):
        self._reader = pa.ipc.open_file(open_seekable(path))
        self._batch_rows = len(self._reader.get_batch(0))

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._batch_rows + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, number: int) -> Sequence:
        batch_index, row_index = divmod(range(len(self))[number], self._batch_rows)
        ids, mask, _, doc_ends = (
            column[row_index].values for column in self._reader.get_batch(batch_index)
        )
        return Sequence(ids.to_numpy(), mask, doc_ends.to_numpy())


def write_token_files(
    docs: DataFrame,
    output: str,
    tokenizer_file: str,
    sequence_length: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Null text is treated as empty and produces only ``end_id``. Null ids sort first, ties are broken by
    a hash of the text, and duplicate rows are preserved. Empty input produces no token files.

    Returns the ``<output>/manifest`` table, which is written last. It lists each file's ``shard`` number,
    ``path``, ``sequences``, ``tokens`` and ``start`` (the total token count of all preceding files).
    The text is shuffled once for range partitioning; the token ids are never shuffled.
    """
    if HadoopFolder(docs.sparkSession, output).exists("manifest"):
        raise FileExistsError(f"{output} already holds token files")
    # Broadcast a single tokenizer. Workers reuse it across tasks, along with its cache of encoded words.
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    sort_keys = ["doc_id", xxhash64("text")]
    # Use the source partition id as a tiebreaker so range partitioning can split duplicates of the same row.
    rows = docs.select(
        col("doc_id").cast("bigint"), "text", spark_partition_id().alias("origin")
    )
    shards = (
        rows.repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    write = partial(_write_shard, output, tokenizer, sequence_length, end_id)
    with small_batches(docs.sparkSession):
        files = materialize(
            shards.mapInArrow(
                write, "shard bigint, path string, sequences bigint, tokens bigint"
            )
        )
    with_totals = with_running_totals(files, ["shard"], through=col("tokens"))
    return write_and_reload(
        with_totals.selectExpr(*files.columns, "through - tokens AS start"),
        f"{output}/manifest",
    )


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the manifest's files into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds its token ids,
    including the end id, as little-endian unsigned 32-bit integers.
    """
    files = manifest.select("path", "start").repartition(
        get_task_count(manifest.sparkSession)
    )
    return files.mapInArrow(
        _read_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _write_shard(
    output: str,
    tokenizer: Broadcast,
    length: int,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
    packed = _pack_sequences(
        slice_text_batches(batches), tokenizer.value["encoder"], length, end_id
    )
    if (first_batch := next(packed, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    n_sequences = 0
    n_tokens = 0
    # A retried task writes identical bytes, so overwriting the file is safe.
    path = f"{output}/tokens-{shard:06d}.arrow"
    with create_file(path) as stream, pa.ipc.new_file(
        stream, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], packed):
            writer.write_batch(batch)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].values.true_count
    yield pa.record_batch(
        {
            "shard": [shard],
            "path": [path],
            "sequences": [n_sequences],
            "tokens": [n_tokens],
        }
    )


def _pack_sequences(
    doc_batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and yield each batch of packed sequences as it fills, then any final partial batch."""
    ids = np.empty(0, encoder.id_type)
    doc_ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    capacity = length * SEQUENCES_PER_BATCH
    for batch in doc_batches:
        new_ids, new_ends = encoder.encode(batch["text"], end_id)
        doc_ends = np.concatenate([doc_ends, new_ends + len(ids)])
        ids = np.concatenate([ids, new_ids])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        while len(ids) >= capacity:
            n_complete_docs = np.searchsorted(doc_ends, capacity, "right")
            yield _build_sequence_batch(
                ids[:capacity],
                doc_ids[:n_complete_docs],
                doc_ends[:n_complete_docs],
                length,
            )
            ids = ids[capacity:]
            doc_ids = doc_ids[n_complete_docs:]
            doc_ends = doc_ends[n_complete_docs:] - capacity
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, length)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    offsets = np.searchsorted(doc_ends, np.arange(0, len(padded) + 1, length), "right")
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(ids)), length
            ),
            "doc_ids": to_list_array(doc_ids, offsets),
            "doc_ends": to_list_array(
                ((doc_ends - 1) % length + 1).astype(np.int32), offsets
            ),
        }
    )


def _read_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        with open_seekable(file["path"]) as source:
            reader, start, pending_ids = (
                pa.ipc.open_file(source),
                file["start"],
                np.empty(0, "<u4"),
            )
            for batch in map(reader.get_batch, range(reader.num_record_batches)):
                row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
                doc_ends = (
                    len(pending_ids)
                    + row_indices * batch["input_ids"].type.list_size
                    + batch["doc_ends"].values.to_numpy()
                )
                ids = np.concatenate(
                    [pending_ids, batch["input_ids"].values.to_numpy()], dtype="<u4"
                )
                offsets = np.concatenate([[0], doc_ends])
                *documents, pending_ids = np.split(ids, doc_ends)
                serialized_ids = pa.array(
                    [document.tobytes() for document in documents], pa.binary()
                )
                columns = [
                    batch["doc_ids"].values,
                    start + offsets[:-1],
                    np.diff(offsets),
                    serialized_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += int(offsets[-1])
