"""SentencePiece encoding that distributes very large documents across tasks.

A long text is split into chunks at fixed offsets, even inside a word. Each chunk yields a small
transfer matrix that scores the paths from any piece that might cross its left boundary to any piece
that might cross its right boundary. The max-plus product of a document's matrices determines which
pieces actually do. Each chunk is then backtracked independently, and the ids are concatenated in
order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from windrow.llm.arrays import to_struct
from windrow.llm.frames import (
    SLICE_BYTES,
    map_texts,
    row_key,
    share,
    iter_slice_bounds,
    get_unused_column_name,
    sanitize_text,
    with_struct_fields,
)
from windrow.llm.max_plus import find_best_path
from windrow.llm.piece_lattice import PieceLattice

_TRANSFER_MATRIX_TYPE = pa.struct(
    {"scores": pa.list_(pa.float64()), "overhangs": pa.list_(pa.int64())}
)


def _add_leading_space(text: str) -> Column:
    """Prepend the space that the model expects. Empty texts become null."""
    return F.when(F.octet_length(text) > 0, F.concat(F.lit(" "), text))


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Use a document's transfer matrices to find how far a piece extends past each boundary."""
    chunks = chunks.sort_by("chunk")
    overhangs = chunks["overhangs"].to_pylist()
    shapes = ((-1, len(exit_offsets)) for exit_offsets in overhangs)
    states = find_best_path(list(map(np.reshape, chunks["scores"].to_pylist(), shapes)))
    right = [exit_offsets[state] for exit_offsets, state in zip(overhangs, states[1:])]
    keys = {"document": chunks["document"], "chunk": chunks["chunk"]}
    return pa.table(keys | {"left": [0, *right[:-1]], "right": right})


class SentencePieceCodec:
    """Encodes and decodes columns with a serialised SentencePiece model."""

    def __init__(self, spark: SparkSession, model: bytes, chunk_chars: int = 2**15):
        lattice = PieceLattice(model)
        if chunk_chars < lattice.longest:
            raise ValueError(
                f"a chunk must hold the longest piece: {lattice.longest} characters"
            )
        self._chunk_chars = chunk_chars
        self._context = lattice.longest
        self._separator = lattice.separator
        self._lattice = share(spark, lattice)

    def _trace(self, text: Column) -> Column:
        lattice = self._lattice
        return map_texts(text, lambda texts: lattice.value.encode(texts), "array<int>")

    def _transfer(self, window: str) -> Column:
        lattice = self._lattice

        def compute_matrices(windows: pa.Array) -> pa.Array:
            transfers = lattice.value.transfers(windows.to_pylist())
            return pa.array(
                [(matrix.ravel(), overhangs) for matrix, overhangs in transfers],
                _TRANSFER_MATRIX_TYPE,
            )

        return map_texts(
            window, compute_matrices, from_arrow_type(_TRANSFER_MATRIX_TYPE)
        )

    def _windows(self, texts: DataFrame) -> DataFrame:
        """Split texts into chunks with context on both sides, and distribute them across tasks."""

        def with_context(chunk: Column, index: Column) -> Column:
            before, after = (
                F.coalesce(F.get("chunks", index + offset), F.lit(""))
                for offset in (-1, 1)
            )
            before = F.lpad(
                F.right(before, F.lit(self._context)), self._context, self._separator
            )
            return F.concat(
                before, chunk, F.rpad(after, self._context, self._separator)
            )

        chunks = F.regexp_extract_all(
            "text", F.lit(f"(?s).{{1,{self._chunk_chars}}}"), 0
        )
        windows = F.posexplode(F.transform("chunks", with_context)).alias(
            "chunk", "window"
        )
        chunked = texts.select("document", chunks.alias("chunks")).select(
            "document", windows
        )
        return chunked.dropDuplicates(["document", "chunk"])

    def _encode_in_chunks(self, texts: DataFrame) -> DataFrame:
        windows = self._windows(texts)
        boundaries = (
            windows.select(
                "document", "chunk", self._transfer("window").alias("transfer")
            )
            .select("document", "chunk", "transfer.*")
            .groupBy("document")
            .applyInArrow(
                _resolve_chunk_boundaries,
                "document string, chunk int, left bigint, right bigint",
            )
        )
        length = F.length("window") - 2 * self._context - F.col("left") + F.col("right")
        aligned_text = F.substr("window", self._context + F.col("left") + 1, length)
        sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
        return (
            windows.join(boundaries, ["document", "chunk"])
            .select("document", "chunk", self._trace(aligned_text).alias("ids"))
            .groupBy("document")
            .agg(F.flatten(sorted_chunks["ids"]).alias("ids"))
        )

    def _short_and_long(
        self, docs: DataFrame, text: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split into short rows that fit in one chunk (unchanged) and long rows (with ``ids``)."""
        key_col = get_unused_column_name(docs, "document")
        is_long = F.zeroifnull(F.octet_length(text)) >= self._chunk_chars
        long_docs = docs.where(is_long).withColumn(key_col, row_key(text))
        texts = long_docs.select(key_col, sanitize_text(_add_leading_space(text))).toDF(
            "document", "text"
        )
        encoded = self._encode_in_chunks(texts).toDF(key_col, "ids")
        return docs.where(~is_long), long_docs.join(encoded, key_col).drop(key_col)

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``ids`` to every row of ``docs`` (doc_id, text), replacing any existing ``ids``.

        The ids match the ``sentencepiece`` library regardless of chunk size. Null and empty texts
        produce no tokens. Rows with a null or duplicate ``doc_id`` are preserved, and empty input
        produces empty output. A text that fits in one chunk has no boundaries to resolve and is
        encoded without a shuffle.
        """
        short_docs, long_docs = self._short_and_long(docs.drop("ids"), text)
        return short_docs.withColumn(
            "ids", self._trace(_add_leading_space(text))
        ).unionByName(long_docs)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Null and empty arrays decode to an empty string.

        Decoding inverts encoding, except that the model treats U+2581 as a space. Control ids are
        skipped, out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 becomes
        U+FFFD.
        """
        lattice = self._lattice

        @F.arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            slices = iter_slice_bounds(
                id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES // 4
            )
            return pa.concat_arrays(
                [lattice.value.decode(id_lists[bounds]) for bounds in slices]
            )

        return F.make_valid_utf8(decode_batch(ids).cast("string"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``ids``, ``n_tokens`` and ``restored`` (whether decoding matches)."""
        lattice = self._lattice
        digest_col = get_unused_column_name(docs, "digest")

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            """Encode and decode in one UDF to avoid the memory cost of a second Python worker."""
            ids = lattice.value.encode(texts)
            originals = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 1, b"")
            return to_struct(
                ids=ids, restored=pc.equal(lattice.value.decode(ids), originals)
            )

        docs = docs.drop("ids", "restored").withColumn(
            digest_col, F.xxhash64(sanitize_text("text"))
        )
        short_docs, long_docs = self._short_and_long(docs, "text")
        results = map_texts(
            _add_leading_space("text"),
            encode_and_verify,
            "ids array<int>, restored boolean",
        )
        long_docs = long_docs.withColumn(
            "restored", F.xxhash64(self.decode("ids")) == F.col(digest_col)
        )
        encoded = (
            with_struct_fields(short_docs, results)
            .unionByName(long_docs)
            .drop("text", digest_col)
        )
        return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))
