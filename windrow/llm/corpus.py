"""Access to a directory of corpus tables and the associated tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.sentence_pieces import SentencePieceCodec
from windrow.llm.token_encoder import TokenEncoder
from windrow.storage import get_total_bytes

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Spark's default limit of 64 MB per Arrow batch suits short rows. With full documents, every task
# has several batches of that size in flight.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
# Spark's minimum input split size, although this much text takes seconds to process.
_MIN_SPLIT_BYTES = 4 * 2**20


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


class Corpus:
    """The tables ``documents``, ``labels``, ``benchmark`` and ``pages``, each as "<name>.parquet".

    Opening a corpus lowers the session's Arrow batch size, unless it is already configured.
    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
    ):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._tokenizer_dir = tokenizer_dir
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._data_dir}/{name}.parquet")

    def texts(self, name: str = "documents") -> DataFrame:
        """Read a table, repartitioning it if it has too few input splits to use all cores."""
        parallelism = self._spark.sparkContext.defaultParallelism
        total_bytes = get_total_bytes(self._spark, f"{self._data_dir}/{name}.parquet")
        df = self.table(name)
        return (
            df.repartition(parallelism)
            if total_bytes < parallelism * _MIN_SPLIT_BYTES
            else df
        )

    def training_labels(self, label_col: str) -> DataFrame:
        labels_df = self.table("labels").filter(~is_held_out())
        return labels_df.select("doc_id", F.col(label_col).alias("label"))

    def _tokenizer_file(self, name: str) -> bytes:
        tokenizer_dir = self._tokenizer_dir or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(tokenizer_dir, name), "rb") as file:
            return file.read()

    def token_encoder(self, name: str = "word_bpe_49k.json") -> TokenEncoder:
        return TokenEncoder(self._tokenizer_file(name).decode())

    def piece_codec(self, name: str = "piece_bpe_32k.model") -> SentencePieceCodec:
        return SentencePieceCodec(self._spark, self._tokenizer_file(name))
