"""From crawled documents to token ids: the stages of a training-data pipeline.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, from which
it reads labels or benchmarks. Its result is written to a numbered directory under OUTPUT before
the next stage starts, so restarting a failed run resumes after the last completed stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Null and empty texts pass through every stage and get no token ids. Nulls in other columns are
preserved, columns outside the document schema are dropped, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.corpus import DOCUMENT_COLUMNS, Corpus
from windrow.llm.decontamination import with_benchmark_hits
from windrow.llm.near_duplicates import drop_near_duplicates
from windrow.llm.queries import TOXICITY_THRESHOLD
from windrow.llm.secret_scan import redact_secrets
from windrow.llm.toxicity import fit_toxicity, with_toxicity
from windrow.session import build_session
from windrow.storage import exists, create_temp_folder, write_once


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    corpus = Corpus(spark, sf_dir)
    model = fit_toxicity(corpus.texts(), corpus.training_labels("toxic"))
    is_non_toxic = (F.col("toxicity") < TOXICITY_THRESHOLD) | (F.col("n_words") == 0)
    return with_toxicity(docs, model).filter(is_non_toxic).select(*DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id per near-duplicate group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    docs_with_hits = with_benchmark_hits(docs, Corpus(spark, sf_dir).table("benchmark"))
    return docs_with_hits.filter(F.size("hits") == 0).select(*DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for modified documents. No rows are dropped."""
    redacted_docs = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.col("text").alias("original"))
    )
    new_length = F.when(F.col("text") != F.col("original"), F.length("text"))
    return redacted_docs.withColumn("n_chars", F.coalesce(new_length, "n_chars")).drop(
        "original"
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and flag whether it round-trips losslessly."""
    return (
        Corpus(spark, sf_dir).piece_codec().round_trip(docs.select(*DOCUMENT_COLUMNS))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("sentence_pieces", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the stages that have no result under ``output`` yet and return the final result.

    A stage's Parquet directory only appears once the write completes, so existing directories are
    reused without validation. Use a separate ``output`` for each corpus.
    """
    docs = Corpus(spark, sf_dir).texts()
    for stage_number, (stage_name, transform) in enumerate(STAGES, 1):
        path = f"{output.rstrip('/')}/{stage_number}-{stage_name}"
        if not exists(spark, path):
            write_once(spark, transform(spark, docs, sf_dir).write, path)
        docs = spark.read.parquet(path)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, staging results as Parquet in the shared directory."""
    return run_pipeline(spark, sf_dir, create_temp_folder(spark, "pipeline").path)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="a folder for the stages' results: new, or of a failed run"
    )
    args = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), args.corpus, args.output)


if __name__ == "__main__":
    main()
