"""Storage of a tokenized corpus as Arrow files of fixed-length training sequences.

The token ids of all documents, each followed by an end id, form one stream ordered by ``doc_id``.
Each shard contains whole documents, packed into fixed-length sequences; the last one is padded.
A shard is an Arrow IPC file: a stream of record batches followed by a batch index. All batches
but the last have the same number of rows, so any sequence can be memory-mapped without a copy.

| Column           | Type                       | Meaning                                      |
|------------------|----------------------------|----------------------------------------------|
| `input_ids`      | fixed-size list of uint16  | Token ids; uint32 if the vocabulary needs it |
| `attention_mask` | fixed-size list of boolean | False for padding                            |
| `document_start` | fixed-size list of boolean | True at the first token of a document        |
| `doc_ids`        | list of int64              | The documents that start in the sequence     |

Every task attempt writes to unique file names, and Spark commits the list of shards as the Parquet
table ``manifest``. Files from failed or duplicate attempts are not listed and are never read.
"""

import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.llm.arrays import lengths_to_offsets, to_lists
from windrow.llm.frames import (
    SLICE_BYTES,
    share,
    iter_slice_bounds,
    iter_text_slices,
    sanitize_text,
)
from windrow.llm.token_encoder import TokenEncoder
from windrow.storage import qualify_path, make_folder

_MANIFEST_SCHEMA = (
    "task bigint, shard bigint, file string, n_documents bigint, n_tokens bigint"
)
_TOKENS_PER_BATCH = 2**19


@dataclass(frozen=True)
class TokenLayout:
    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    # A task buffers one shard in memory and flushes it soon after it reaches this many tokens.
    shard_tokens: int = 2**25


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and the path within it."""
    if path.startswith("file:") or "://" not in path:
        local_path = path.removeprefix("file://").removeprefix("file:")
        return pyarrow.fs.LocalFileSystem(use_mmap=True), local_path
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )


class TokenShard:
    """Random access to the sequences of one file, for a data loader. Needs no Spark session."""

    def __init__(self, path: str):
        filesystem, fs_path = _resolve_filesystem(path)
        self._reader = pa.ipc.open_file(filesystem.open_input_file(fs_path))
        last_index = self._reader.num_record_batches - 1
        self._batch_rows = int(self._reader.schema.metadata[b"rows_per_batch"])
        self._rows = (
            last_index * self._batch_rows + self._reader.get_batch(last_index).num_rows
        )

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the columns of one sequence. For a local file these are zero-copy views."""
        batch_index, row = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return {name: batch[name][row].values for name in batch.schema.names}

    def documents(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the document ids, concatenated tokens and offsets that delimit each document."""
        table = self._reader.read_all()
        tokens, attention_mask, is_doc_start, doc_ids = (
            pa.concat_arrays([chunk.flatten() for chunk in table[name].chunks])
            for name in ("input_ids", "attention_mask", "document_start", "doc_ids")
        )
        return (
            doc_ids,
            tokens.to_numpy(),
            np.append(np.flatnonzero(is_doc_start), attention_mask.true_count),
        )


def _write_shard(
    path: str,
    doc_ids: pa.Array,
    tokens: np.ndarray,
    doc_starts: np.ndarray,
    layout: TokenLayout,
) -> None:
    seq_len = layout.sequence_length
    rows_per_batch = max(_TOKENS_PER_BATCH // seq_len, 1)
    columns = {
        "input_ids": pa.list_(pa.from_numpy_dtype(tokens.dtype), seq_len),
        "attention_mask": pa.list_(pa.bool_(), seq_len),
        "document_start": pa.list_(pa.bool_(), seq_len),
        "doc_ids": pa.list_(pa.int64()),
    }
    metadata = {
        "rows_per_batch": rows_per_batch,
        "end_id": layout.end_id,
        "pad_id": layout.pad_id,
    }
    schema = pa.schema(columns, {name: str(value) for name, value in metadata.items()})
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_output_stream(fs_path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for batch_start in range(0, len(tokens), rows_per_batch * seq_len):
            unpadded = tokens[batch_start : batch_start + rows_per_batch * seq_len]
            padded = np.pad(
                unpadded, (0, -len(unpadded) % seq_len), constant_values=layout.pad_id
            )
            doc_bounds = np.searchsorted(
                doc_starts, batch_start + np.arange(0, len(padded) + 1, seq_len)
            )
            is_doc_start = np.zeros(len(padded), bool)
            is_doc_start[doc_starts[doc_bounds[0] : doc_bounds[-1]] - batch_start] = (
                True
            )
            flat_columns = padded, np.arange(len(padded)) < len(unpadded), is_doc_start
            list_columns = [
                pa.FixedSizeListArray.from_arrays(pa.array(values), seq_len)
                for values in flat_columns
            ]
            sequence_doc_ids = to_lists(
                doc_ids[doc_bounds[0] : doc_bounds[-1]], np.diff(doc_bounds)
            )
            writer.write_batch(
                pa.record_batch([*list_columns, sequence_doc_ids], schema)
            )


def _encode_shards(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, layout: TokenLayout
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Encode a partition's documents, and group their ids, tokens and lengths into shards."""
    max_token_id = max(encoder.vocabulary_size - 1, layout.end_id, layout.pad_id)
    token_dtype = np.uint16 if max_token_id < 2**16 else np.uint32
    buffer, buffered_tokens = [], 0
    for batch in batches:
        row = 0
        for texts in iter_text_slices(batch["text"], 4 * SLICE_BYTES):
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids.astype(token_dtype), offsets[1:], layout.end_id)
            doc_ids = batch["doc_id"].take(np.arange(row, row + len(texts)))
            buffer.append((doc_ids, ids, np.diff(offsets) + 1))
            row = row + len(texts)
            buffered_tokens = buffered_tokens + len(ids)
            if buffered_tokens >= layout.shard_tokens:
                yield buffer
                buffer, buffered_tokens = [], 0
    if buffer:
        yield buffer


def write_token_files(
    docs: DataFrame, folder: str, encoder: TokenEncoder, layout: TokenLayout
) -> None:
    """Tokenize the full texts of ``docs`` (doc_id, text) and write them as shards in ``folder``.

    The folder must be accessible to all executors. A null or empty text is encoded as just the end
    id. Rows with the same ``doc_id`` are all written, ordered by text; null ids sort first. Other
    columns are ignored. Empty input produces an empty manifest. The write fails if the folder
    already has a manifest.
    """
    spark = docs.sparkSession
    folder, shared_encoder = qualify_path(spark, folder), share(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for shard_index, parts in enumerate(
            _encode_shards(batches, shared_encoder.value, layout)
        ):
            doc_ids, tokens, lengths = zip(*parts)
            doc_ids = pa.concat_arrays(doc_ids)
            tokens = np.concatenate(tokens)
            file_name = f"tokens-{partition_id:06}-{shard_index:04}-{attempt_id}.arrow"
            doc_starts = lengths_to_offsets(np.concatenate(lengths))[:-1]
            _write_shard(f"{folder}/{file_name}", doc_ids, tokens, doc_starts, layout)
            counts = {"n_documents": len(doc_ids), "n_tokens": len(tokens)}
            yield pa.RecordBatch.from_pylist(
                [
                    {"task": partition_id, "shard": shard_index, "file": file_name}
                    | counts
                ]
            )

    make_folder(spark, folder)
    (
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the shards, each with its ``path`` and its ``start`` offset in the token stream.

    The unpartitioned window runs in a single task, which is fine for one small row per shard.
    """
    preceding_shards = Window.orderBy("task", "shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return shards.select(
        F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "file").alias("path"),
        F.zeroifnull(F.sum("n_tokens").over(preceding_shards)).alias("start"),
        "n_documents",
        "n_tokens",
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, including the end id.

    ``start`` is the document's offset in the token stream, excluding padding. ``ids`` is an array
    of integers or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """

    def build_ids_column(tokens: np.ndarray, lengths: np.ndarray) -> pa.Array:
        if not packed:
            return to_lists(tokens.astype(np.int32), lengths)
        buffers = (4 * lengths_to_offsets(lengths)).astype(np.int32), tokens.astype(
            "<u4"
        )
        return pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            doc_ids, tokens, offsets = TokenShard(shard["path"]).documents()
            lengths = np.diff(offsets)
            for bounds in iter_slice_bounds(lengths, _TOKENS_PER_BATCH):
                ids = build_ids_column(
                    tokens[offsets[bounds.start] : offsets[bounds.stop]],
                    lengths[bounds],
                )
                columns = [
                    doc_ids[bounds],
                    shard["start"] + offsets[bounds],
                    lengths[bounds],
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest = read_manifest(spark, folder)
    shards = manifest.select("path", "start").repartition(max(manifest.count(), 1))
    ids_type = "binary" if packed else "array<int>"
    return shards.mapInArrow(
        read_shards, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )
