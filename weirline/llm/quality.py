"""Train a text quality classifier with positive-unlabelled (PU) learning.

Unlabelled web text is a mixture of positives (high quality) and negatives, and the fraction of
positives is the class *prior*. The loss on negatives is therefore the loss on web text minus the
prior times the loss on trusted text. That estimate is unbiased, but overfitting can drive it below
zero, so it is clamped to be non-negative (Kiryo et al., 2017). The prior comes from best-bin
estimation (Garg et al., 2021).
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from weirline.llm.batches import map_chunks
from weirline.llm.documents import sanitize_text
from weirline.llm.training import (
    SampleLimit,
    minimise_adam,
    draw_stratified_sample,
    sigmoid,
)
from weirline.llm.words import Bytes, TokenizedTexts, ngram_hashes, split_words
from weirline.session import ship_with_tasks
from weirline.storage.scratch import materialize, scratch_scope

ship_with_tasks(__name__)

THRESHOLD = 0.3

# Character classes whose relative frequencies in a text are used as features.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "#$%&*+=@^_~\\",
    "|<>[]{}",
    "\n",
)
_NGRAM_LENGTHS = (1, 2, 5)
N_FEATURES = len(_CHARACTER_KINDS) + len(_NGRAM_LENGTHS) + 5
_RIDGE = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over :func:`text_features`, with the estimated positive class prior."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return a quality score from 0 to 1 for each text. Texts with no words score 0."""
        features = text_features(texts)
        return sigmoid((features * self.weights).sum(axis=1) + self.bias) * (
            features[:, 0] > 0
        )


def fit_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    prior: float | None = None,
) -> QualityModel:
    """Fit a model on bounded samples of trusted documents (positive) and all ``docs`` (unlabelled).

    Features come from the text only. If ``prior`` is omitted, it is estimated from every row of
    ``docs``. Null or unmatched trusted ids are skipped, and duplicates count once. With no trusted
    text, the model is untrained and every text that contains words scores 0.5.
    """
    with scratch_scope():
        sample = draw_stratified_sample(
            docs.select("doc_id", sanitize_text()),
            {1: trusted_ids, 0: docs},
            sample_limit,
        )
        features_df = map_chunks(
            sample,
            "text",
            lambda texts: [list(text_features(texts))],
            "features array<double>",
        )
        table = features_df.toArrow().sort_by("doc_id")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, N_FEATURES)
    is_trusted = table["label"].to_numpy() == 1
    if is_trusted.all() or not is_trusted.any():
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.5)
    histogram_fn = partial(_corpus_histogram, docs)
    return fit_positive_unlabelled(
        features[is_trusted], features[~is_trusted], prior, histogram_fn
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` from 0 to 1 for each input row.

    Texts are never truncated. Null, empty or blank texts score 0. Scores depend only on the text,
    so duplicate rows get the same score and null ids are allowed. Empty input returns no rows,
    and other columns are ignored.
    """
    texts = docs.select("doc_id", sanitize_text())
    return map_chunks(texts, "text", lambda chunk: [model.score(chunk)], "score double")


def fit_positive_unlabelled(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float | None = None,
    histogram_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> QualityModel:
    """Minimise the non-negative PU risk with sigmoid loss over the two feature matrices.

    If ``unlabelled`` is a sample, ``histogram_fn(weights, cuts)`` supplies the full-population
    histogram used to estimate the prior: row counts by weighted feature sum, binned at ``cuts``.
    """
    raw_positive = positive
    histogram_fn = histogram_fn or partial(_histogram, unlabelled)
    centre = positive.mean(axis=0)
    scale = unlabelled.std(axis=0) + 1e-2
    positive, unlabelled = (
        np.c_[(rows - centre) / scale, np.ones(len(rows))]
        for rows in (positive, unlabelled)
    )
    ridge = np.r_[np.full(len(centre), _RIDGE), 0]

    def logistic_gradient(params: np.ndarray) -> np.ndarray:
        positive_term = sigmoid(-positive @ params) @ positive / len(positive)
        return (
            sigmoid(unlabelled @ params) @ unlabelled / len(unlabelled)
            - positive_term
            + ridge * params
        )

    ranking_params = minimise_adam(
        logistic_gradient, np.zeros(len(ridge)), steps=300, rate=0.1
    )
    if prior is None:
        weights = ranking_params[:-1] / scale
        cuts = np.unique((raw_positive * weights).sum(axis=1))
        prior = estimate_prior(
            _histogram(raw_positive, weights, cuts), histogram_fn(weights, cuts)
        )

    def risk_gradient(params: np.ndarray) -> np.ndarray:
        positive_probs = sigmoid(positive @ params)
        unlabelled_probs = sigmoid(unlabelled @ params)
        positive_grad = (
            (positive_probs * (1 - positive_probs)) @ positive / len(positive)
        )
        unlabelled_grad = (
            (unlabelled_probs * (1 - unlabelled_probs)) @ unlabelled / len(unlabelled)
        )
        gradient = ridge * params - prior * positive_grad
        if unlabelled_probs.mean() - prior * positive_probs.mean() > 0:
            gradient += unlabelled_grad - prior * positive_grad
        return gradient

    params = minimise_adam(risk_gradient, ranking_params, steps=600, rate=0.05)
    weights = params[:-1] / scale
    return QualityModel(weights, float(params[-1] - centre @ weights), prior)


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from two score histograms.

    The score must rank positives higher. Above a threshold that no negative reaches, the ratio of
    the unlabelled to the positive tail fraction equals the prior. The threshold is chosen to
    minimise the upper confidence bound on that ratio.
    """
    positive_tail, unlabelled_tail = (
        1 - np.cumsum(counts)[:-1] / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    margin = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(unlabelled_tail[best_bin] / positive_tail[best_bin])


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: log word count plus word, repetition and character ratios.

    No feature needs a word list, so a model works for any space-delimited language. Ratios are
    smoothed to reduce noise in very short texts.
    """
    text_bytes = Bytes.of(texts)
    words = split_words(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    n_words = np.diff(words.bounds)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]

    def word_ratio(matched_text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(matched_text_indices, minlength=len(texts)) / (n_words + 4)

    def byte_ratio(char_class: str) -> np.ndarray:
        positions = np.flatnonzero(text_bytes.among(char_class.encode()))
        return np.diff(np.searchsorted(positions, text_bytes.bounds)) / (
            np.diff(text_bytes.bounds) + 24
        )

    bigram_starts = words.begin_runs(2)
    adjacent_repeats = bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
    return np.column_stack(
        [
            np.log1p(n_words),
            word_ratio(text_indices[word_lengths <= 3]),
            word_ratio(text_indices[word_lengths >= 16]),
            word_ratio(text_indices[adjacent_repeats]),
            _repeated_line_ratio(texts),
            *(
                word_ratio(_find_repeated_ngrams(words, hashes, length))
                for length in _NGRAM_LENGTHS
            ),
            *map(byte_ratio, _CHARACTER_KINDS),
        ]
    )


def _assign_bins(
    features: np.ndarray, weights: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    """Return each row's bin index: the number of ascending ``cuts`` <= its weighted sum."""
    return np.searchsorted(cuts, (features * weights).sum(axis=1), side="right")


def _histogram(
    features: np.ndarray, weights: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    return np.bincount(_assign_bins(features, weights, cuts), minlength=len(cuts) + 1)


def _corpus_histogram(
    docs: DataFrame, weights: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    """Compute :func:`_histogram` over all documents, collecting only bin counts to the driver."""
    binned = map_chunks(
        docs.select(sanitize_text()),
        "text",
        lambda texts: [_assign_bins(text_features(texts), weights, cuts)],
        "bin long",
    )
    with scratch_scope():
        counts = dict(materialize(binned.groupBy("bin").count(), "histogram").collect())
    return np.array([counts.get(bin_index, 0) for bin_index in range(len(cuts) + 1)])


def _find_repeated_ngrams(
    words: TokenizedTexts, hashes: np.ndarray, length: int
) -> np.ndarray:
    """Return the text index of each n-gram that already occurred earlier in the same text."""
    starts = words.begin_runs(length)
    hash_bits = 63 - len(words.bounds).bit_length()
    truncated_hashes = (ngram_hashes(hashes, length)[starts] >> 64 - hash_bits).view(
        np.int64
    )
    keys = np.sort(words.owners()[starts] << hash_bits | truncated_hashes)
    return keys[1:][keys[1:] == keys[:-1]] >> hash_bits


def _repeated_line_ratio(texts: pa.Array) -> np.ndarray:
    lines = split_words(texts, b"\r\n")
    n_repeated = np.bincount(
        _find_repeated_ngrams(lines, lines.hashes(), 1), minlength=len(texts)
    )
    return n_repeated / (np.diff(lines.bounds) + 1)
