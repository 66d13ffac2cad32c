"""Predefined queries, each running one operator over a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.corpus import Corpus, is_held_out
from windrow.llm.decontamination import with_benchmark_hits
from windrow.llm.main_text import with_main_text
from windrow.llm.near_duplicates import group_near_duplicates
from windrow.llm.quality import fit_quality, with_quality
from windrow.llm.secret_scan import SECRET_RULES, with_secrets
from windrow.llm.token_files import TokenLayout, read_token_files, write_token_files
from windrow.llm.toxicity import fit_toxicity, with_toxicity
from windrow.storage import create_temp_folder

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
_TOKEN_LAYOUT = TokenLayout(end_id=2)


def _build_prediction_columns(score_col: str, threshold: float) -> list[Column]:
    return [
        F.col("doc_id"),
        is_held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    ]


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = with_main_text(Corpus(spark, data_dir).texts("pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    corpus = Corpus(spark, data_dir)
    folder = create_temp_folder(spark, "tokens").path
    write_token_files(
        corpus.table("documents"), folder, corpus.token_encoder(), _TOKEN_LAYOUT
    )
    tokenized = read_token_files(spark, folder, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    corpus = Corpus(spark, data_dir)
    model = fit_toxicity(corpus.texts(), corpus.training_labels("toxic"))
    scored = with_toxicity(corpus.texts(), model)
    return scored.select(
        *_build_prediction_columns("toxicity", TOXICITY_THRESHOLD), "passages"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    corpus = Corpus(spark, data_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return with_benchmark_hits(corpus.texts(), corpus.table("benchmark")).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the strong findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    strong_kinds = [kind for kind, rule in SECRET_RULES.items() if not rule.needs]
    return with_secrets(Corpus(spark, data_dir).texts()).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    corpus = Corpus(spark, data_dir)
    model = fit_quality(corpus.texts(), corpus.training_labels("quality"))
    scored = with_quality(corpus.texts(), model)
    return scored.select(
        *_build_prediction_columns("quality", QUALITY_THRESHOLD), "saved_bytes"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return group_near_duplicates(Corpus(spark, data_dir).texts())


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    corpus = Corpus(spark, data_dir)
    encoded = corpus.piece_codec().round_trip(corpus.texts())
    return encoded.select("doc_id", "n_tokens", "ids", "restored")
