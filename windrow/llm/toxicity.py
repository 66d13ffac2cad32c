"""Toxic passage detection for texts of any length.

Each word is scored by its log-odds of coming from toxic rather than clean text, so neutral words
score slightly below zero. The maximal-scoring segments of a text are its candidate passages. An
extreme-value distribution fitted to clean texts gives each segment a surprise (negative log
p-value) for that text length, and the total surprise is calibrated into a probability. As a result,
a long document does not dilute a short passage, and length alone does not inflate the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.arrays import lengths_to_parent_indices, to_lists, to_struct
from windrow.llm.frames import map_texts, share, iter_text_slices, with_struct_fields
from windrow.llm.segments import ExtremeValueLaw, find_maximal_segments
from windrow.llm.training import (
    NUM_FOLDS,
    Calibration,
    sample_labelled_examples,
    estimate_positive_rate,
)
from windrow.llm.words import PUNCTUATION_TRANSLATION, Words
from windrow.storage import Stage, staging

# Word prefixes of these lengths are also tokens, so rare forms inherit the score of their stem.
_STEM_BYTES = (4, 6)
# Dirichlet prior: one pseudo-count per token, split between the classes in proportion to size.
_PRIOR_EXAMPLES = 1.0
# Prior log-odds against a token being associated with toxicity.
_PRIOR_PENALTY = 6.0
# Tokens below this threshold mostly reflect language or topic, so they get the background score.
_MIN_LOG_ODDS = 1.0
# The background score must be negative, or a passage would never end.
_MAX_BACKGROUND_SCORE = -0.01

_FINDINGS_SCHEMA = """
    n_words bigint,
    surprise double,
    passages array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>
"""


def _tokens(words: Words) -> list[np.ndarray]:
    """Return the full-word hashes, followed by the stem hashes for each stem length."""
    return [
        words.hashes(),
        *(words.stem_hashes(size) + np.uint64(size) for size in _STEM_BYTES),
    ]


class Lexicon:
    """Log-odds scores for tokens that indicate toxicity, with a background score for the rest."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, totals: np.ndarray):
        """Build from per-token clean and toxic example counts and their totals over all tokens."""
        class_priors = (totals + 1) / (totals.sum() + 2)
        clean_rate, toxic_rate = (counts / class_priors + _PRIOR_EXAMPLES).T
        expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_priors
        log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=1
        )
        posterior = np.exp(-np.logaddexp(0, _PRIOR_PENALTY - log_likelihood_ratio))
        scores = posterior * np.log(toxic_rate / clean_rate)
        is_toxic = scores >= _MIN_LOG_ODDS
        clean_remainder, toxic_remainder = 1 - counts[is_toxic].sum(axis=0) / (
            totals + 1
        )
        background_score = min(
            np.log(toxic_remainder / clean_remainder), _MAX_BACKGROUND_SCORE
        )
        self._tokens = pd.Index(tokens[is_toxic])
        # Sums of multiples of 1/4096 are exact, so results do not depend on other texts in a batch.
        self._scores = (
            np.round(np.append(scores[is_toxic], background_score) * 4096) / 4096
        )

    def scores(self, words: Words) -> np.ndarray:
        """Return each word's highest token score. Unknown tokens (index -1) score as background."""
        indexes = map(self._tokens.get_indexer, _tokens(words))
        return np.maximum.reduce([self._scores[index] for index in indexes])

    def segments(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end word indices and the scores of each text's maximal segments."""
        scores = self.scores(words)
        hits = np.flatnonzero(scores > 0)
        sum_after = np.cumsum(scores)[hits]
        steps = list(
            zip(hits.tolist(), (sum_after - scores[hits]).tolist(), sum_after.tolist())
        )
        bounds = np.unique(np.searchsorted(hits, words.offsets)).tolist()
        segments = [
            seg
            for a, b in zip(bounds, bounds[1:])
            for seg in find_maximal_segments(steps[a:b])
        ]
        starts, ends, sum_before, sum_after, _ = (
            np.array(segments, float).reshape(-1, 5).T
        )
        return starts.astype(np.int64), ends.astype(np.int64), sum_after - sum_before


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: ExtremeValueLaw
    calibration: Calibration


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the examples containing each token, per batch and (fold, label) cell."""
    for batch in batches:
        for cell in pc.unique(batch["cell"]):
            example_tokens = []
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["cell"], cell))
            ):
                words = Words(texts, PUNCTUATION_TRANSLATION)
                tokens_by_text = np.split(
                    np.column_stack(_tokens(words)), words.offsets[1:-1]
                )
                example_tokens += [
                    pd.unique(tokens.ravel()) for tokens in tokens_by_text
                ]
            tokens, counts = np.unique(
                np.concatenate(example_tokens).view(np.int64), return_counts=True
            )
            columns = [tokens, pa.repeat(cell, len(tokens)), counts]
            yield pa.record_batch(columns, ["token", "cell", "examples"])


def _fit_lexicons(
    examples: DataFrame, vocab_size: int, stage: Stage
) -> tuple[Lexicon, list[Lexicon]]:
    """Return a lexicon fitted to all examples, and one per fold with that fold held out."""
    cells = [f"cell_{cell}" for cell in range(2 * NUM_FOLDS)]
    cell_counts = (
        (F.col("cell") == cell).cast("int") * F.col("examples")
        for cell in range(2 * NUM_FOLDS)
    )
    token_counts = stage(
        examples.select("text", (2 * F.col("fold") + F.col("label")).alias("cell"))
        .mapInArrow(_count_tokens, "token bigint, cell int, examples bigint")
        .groupBy("token")
        .agg(*(F.sum(count).alias(cell) for count, cell in zip(cell_counts, cells)))
    )
    totals = np.reshape(
        token_counts.agg(*(F.zeroifnull(F.sum(c)) for c in cells)).first(),
        (NUM_FOLDS, 2),
    )
    clean, toxic = (sum(map(F.col, cells[label::2])) for label in (0, 1))
    candidates = token_counts.where(toxic > 1).orderBy(
        F.desc(toxic / (clean + 1)), "token"
    )
    table = candidates.limit(vocab_size).toArrow()
    tokens = table["token"].to_numpy().view(np.uint64)
    counts = np.column_stack([table[cell].to_numpy() for cell in cells]).reshape(
        -1, NUM_FOLDS, 2
    )
    all_counts = counts.sum(axis=1)
    all_totals = totals.sum(axis=0)
    return Lexicon(tokens, all_counts, all_totals), [
        Lexicon(tokens, all_counts - counts[:, fold], all_totals - totals[fold])
        for fold in range(NUM_FOLDS)
    ]


def _scan_out_of_fold(examples: DataFrame, lexicons: list[Lexicon]) -> pa.Table:
    """Return each example's label, word count and out-of-fold segment scores."""
    shared_lexicons = share(examples.sparkSession, lexicons)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, label in np.ndindex(NUM_FOLDS, 2):
                mask = pc.and_(
                    pc.equal(batch["fold"], fold), pc.equal(batch["label"], label)
                )
                for texts in iter_text_slices(batch["text"].filter(mask)):
                    words = Words(texts, PUNCTUATION_TRANSLATION)
                    starts, _, scores = shared_lexicons.value[fold].segments(words)
                    text_scores = to_lists(
                        scores, np.diff(np.searchsorted(starts, words.offsets))
                    )
                    columns = [np.full(len(texts), label), words.counts, text_scores]
                    yield pa.record_batch(columns, ["label", "n_words", "scores"])

    return examples.mapInArrow(
        score_batches, "label bigint, n_words bigint, scores array<double>"
    ).toArrow()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 20_000,
    vocab_size: int = 100_000,
) -> ToxicityModel:
    """Fit a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, label, where 1 is toxic).

    ``max_per_class`` caps the documents sampled per label, and ``vocab_size`` caps the individually
    scored tokens. If either class is missing, every text scores the smoothed positive rate.
    """
    with staging(docs.sparkSession) as stage:
        examples = sample_labelled_examples(docs, labels, max_per_class, stage)
        lexicon, fold_lexicons = _fit_lexicons(examples, vocab_size, stage)
        scored = _scan_out_of_fold(examples, fold_lexicons)
    label = scored["label"].to_numpy()
    n_words = scored["n_words"].to_numpy()
    scores = pc.list_flatten(scored["scores"]).to_numpy()
    example_ids = lengths_to_parent_indices(
        pc.list_value_length(scored["scores"]).to_numpy()
    )
    distribution = ExtremeValueLaw.fit(
        scores[label[example_ids] == 0], int(n_words[label == 0].sum())
    )
    surprise = np.bincount(
        example_ids, distribution.surprise(scores, n_words[example_ids]), len(label)
    )
    calibration = Calibration.fit(
        np.log1p(surprise)[:, None], label, estimate_positive_rate(labels, 0.1)
    )
    return ToxicityModel(lexicon, distribution, calibration)


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    significance: float = 0.01,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``surprise``, ``passages`` and ``toxicity`` (0 to 1), without a shuffle.

    ``passages`` lists the segments whose p-value is at most ``significance``, as end-exclusive code
    point offsets. Ties between overlapping segments go to the shorter one. Null and empty texts
    score the same as texts with no toxic tokens. All rows are preserved, empty input gives empty
    output, and existing columns with these four names are replaced.
    """
    shared_model = share(docs.sparkSession, model)

    def score_texts(texts: pa.Array) -> pa.Array:
        words = Words(texts, PUNCTUATION_TRANSLATION)
        word_starts, word_ends, scores = shared_model.value.lexicon.segments(words)
        text_ids = words.text_of(word_starts)
        surprise = shared_model.value.law.surprise(scores, words.counts[text_ids])
        p_value = np.exp(-surprise)
        is_significant = p_value <= significance
        start, end = words.character_spans(
            word_starts[is_significant], word_ends[is_significant]
        )
        passages = to_struct(
            start=start,
            end=end,
            log_odds=scores[is_significant],
            p_value=p_value[is_significant],
        )
        return to_struct(
            n_words=words.counts,
            surprise=np.bincount(text_ids, surprise, len(texts)).astype(float),
            passages=to_lists(
                passages, np.bincount(text_ids[is_significant], minlength=len(texts))
            ),
        )

    scored = with_struct_fields(
        docs, map_texts(text_col, score_texts, _FINDINGS_SCHEMA)
    )
    return scored.withColumn(
        "toxicity", model.calibration.probability(F.log1p("surprise"))
    )
