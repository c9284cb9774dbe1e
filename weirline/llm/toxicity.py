"""Train a sentence-level toxicity classifier from document-level labels.

This is multiple-instance learning with a noisy-OR model. A document is a bag of sentences, and
is toxic if any of them is:

    P(document) = 1 - (1 - leak) * product of (1 - P(sentence))

A sentence's probability is a logistic function of its *cues*, which are word or stem features.
Cue weights are non-negative, so adding benign text cannot mask toxic content. The leak term
absorbs labels that no sentence explains, which keeps benign sentences near zero and prevents
false positives on long documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.batches import (
    split_batches,
    build_list_array,
    map_chunks,
    offsets_to_parent_indices,
)
from weirline.llm.documents import sanitize_text
from weirline.llm.training import (
    SampleLimit,
    minimise_adam,
    draw_stratified_sample,
    is_in_values,
    sigmoid,
    softplus,
)
from weirline.llm.words import (
    ASCII_WHITESPACE,
    Bytes,
    distinct,
    split_normalised_words,
    ngram_hashes,
    mix64,
)
from weirline.session import ship_with_tasks
from weirline.storage.scratch import scratch_scope

ship_with_tasks(__name__)

THRESHOLD = 0.7
MAX_CUES = 4096

_STEM_LENGTHS = (7, 6, 5, 4)
# G-statistic thresholds: the minimum for a cue to be fitted, and the significance threshold above
# which it is more likely a real signal than the best chance result among all other words.
_MIN_EVIDENCE, _EVEN_EVIDENCE = 8, 26
# Minimum ratio of a cue's frequency in toxic documents to its frequency in non-toxic ones.
_MIN_LIFT = 3
_MIN_PURITY = 0.95
_LASSO, _RIDGE = 0.6, 1.0
# At this bias it takes ten million sentences without a cue to reach the threshold.
_QUIET_BIAS, _RARE_LEAK = -16.0, -4.0
_N_FINGERPRINTS = 12
_PREDICTION_SCHEMA = "score double, offending array<struct<sentence_no: long, score: double, text: string>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR parameters as logits: cue ``weights``, sentence ``bias`` and document ``leak``."""

    cues: pa.Array
    weights: np.ndarray
    bias: float
    leak: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score`` and its ``offending`` sentences (probability above 0.5)."""
        sentences, offsets = _split_sentences(texts)
        doc_indices = offsets_to_parent_indices(offsets)
        sentence_indices, cue_indices = _find_cues(sentences, self.cues)
        logits = self.bias + np.bincount(
            sentence_indices, self.weights[cue_indices], len(sentences)
        )
        hazards = softplus(self.leak) + np.bincount(
            doc_indices, softplus(logits), len(texts)
        )
        toxic_indices = np.flatnonzero(logits > 0)
        offending = pa.StructArray.from_arrays(
            [
                toxic_indices - offsets[doc_indices[toxic_indices]],
                sigmoid(logits[toxic_indices]),
                pc.ascii_trim_whitespace(sentences.take(toxic_indices)).cast(
                    pa.string()
                ),
            ],
            ["sentence_no", "score", "text"],
        )
        columns = [
            -np.expm1(-hazards),
            build_list_array(offending, doc_indices[toxic_indices], len(texts)),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "offending"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Fit the noisy-OR model to a bounded sample of documents whose ``labels.toxic`` is 0 or 1.

    Features come from the text only. Null labels and labels without a document are skipped,
    duplicate labels count once, and conflicting labels count once each. Unless both classes are
    present, no cues are learned and every text scores low.
    """
    strata = {
        label: labels.filter(F.col("toxic").cast("int") == label) for label in (0, 1)
    }
    with scratch_scope():
        sample = draw_stratified_sample(
            docs.select("doc_id", sanitize_text()), strata, limit
        )
        sample = _drop_near_duplicates(sample)
        cues, g_stats = _screen_cues(sample)
        if not len(cues):
            return ToxicityModel(cues, np.zeros(0), _QUIET_BIAS, _RARE_LEAK)
        bags = map_chunks(
            sample,
            "text",
            lambda texts: _build_cue_bags(texts, cues),
            "n_sentences long, sentence_nos array<long>, cues array<long>",
        )
        return _fit(bags.toArrow().sort_by("doc_id"), cues, g_stats)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the ``offending`` sentences for each row.

    Texts are never truncated. A null or empty text scores the leak probability. Scores depend only
    on the text, so duplicate rows get the same score and null ids are allowed. An empty input
    returns no rows, and other columns are ignored.
    """
    scored = docs.select("doc_id", _prediction_column(model).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, with all columns."""
    return docs.filter(_prediction_column(model)["score"] < threshold)


def _prediction_column(model: ToxicityModel) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([model.judge(chunk["text"]) for chunk in chunks])

    return predict(sanitize_text())


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at line ends or ``.!?`` plus whitespace; return the sentences and per-text offsets."""
    raw = Bytes.of(texts)
    is_space = raw.among(ASCII_WHITESPACE)
    is_boundary = (
        raw.among(b".!?")[:-1] & is_space[1:] | ~is_space[:-1] & raw.among(b"\r\n")[1:]
    )
    sentences, byte_offsets = raw.cut(is_boundary)
    return sentences, np.searchsorted(byte_offsets, raw.bounds)


def _iter_word_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then dash-suffixed stems of decreasing length (null for shorter words)."""
    vocabulary = vocabulary.cast(pa.string())
    yield vocabulary
    word_lengths = pc.utf8_length(vocabulary)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "-", ""
        )
        yield pc.if_else(pc.greater_equal(word_lengths, length), stems, None)


def _find_cues(sentences: pa.Array, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (sentence, cue) index pairs, matching each word to its most specific cue."""
    words = split_normalised_words(sentences)
    form_matches = (
        pc.index_in(forms, cues) for forms in _iter_word_forms(words.vocabulary)
    )
    cue_indices = pc.coalesce(*form_matches).fill_null(-1).to_numpy()[words.codes]
    hits = np.flatnonzero(cue_indices >= 0)
    return np.divmod(distinct(words.owners()[hits] << 32 | cue_indices[hits]), 1 << 32)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicate documents, whose shared rare words would otherwise look like cues."""
    signatures = map_chunks(sample, "text", _fingerprints, "prints array<long>")
    seen, duplicate_ids = set(), []
    for doc_id, label, signature in sorted(signatures.collect()):
        hash_keys = {(label, min_hash) for min_hash in signature}
        if 3 * len(hash_keys & seen) >= len(hash_keys):
            duplicate_ids.append(doc_id)
        seen |= hash_keys
    return sample.filter(~is_in_values("doc_id", duplicate_ids))


def _fingerprints(texts: pa.Array) -> tuple:
    """Compute a short MinHash signature over each text's word 4-grams and trailing words."""
    words = split_normalised_words(texts)
    hashes = words.hashes()
    starts = words.begin_runs(4)
    hashes[starts] = ngram_hashes(hashes, 4)[starts]
    min_hashes = np.full((_N_FINGERPRINTS, len(texts)), np.iinfo(np.int64).max)
    doc_indices = words.owners()
    for row in min_hashes:
        hashes = mix64(hashes)
        np.minimum.at(row, doc_indices, hashes.view(np.int64))
    return (list(min_hashes.T.copy()),)


def _count_cues(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = split_normalised_words(docs["text"])
    word_docs, codes = np.divmod(distinct(words.owners() << 32 | words.codes), 1 << 32)
    for forms in _iter_word_forms(words.vocabulary):
        cues = forms.dictionary_encode(null_encoding="encode")
        cue_docs, cue_indices = np.divmod(
            distinct(word_docs << 32 | cues.indices.to_numpy()[codes]), 1 << 32
        )
        counts = {
            "cue": cues.dictionary,
            "n": np.bincount(cue_indices),
            "n_toxic": np.bincount(
                cue_indices, docs["label"].to_numpy()[cue_docs]
            ).astype(np.int64),
        }
        yield pa.record_batch(counts).drop_null()


def _screen_cues(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the cues most significantly associated with toxic documents, with G-statistics."""
    n_docs, n_toxic_docs = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_toxic_docs in (0, n_docs):
        return pa.array([], pa.string()), np.zeros(0)
    n = F.col("n")
    n_toxic = F.col("n_toxic")
    toxic_rate = n_toxic_docs / n_docs
    cells = (
        (n_toxic, n * toxic_rate),
        (n - n_toxic, n * (1 - toxic_rate)),
        (n_toxic_docs - n_toxic, (n_docs - n) * toxic_rate),
        (n_docs - n_toxic_docs - n + n_toxic, (n_docs - n) * (1 - toxic_rate)),
    )
    terms = (
        F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    g_stat = 2 * sum(terms)
    has_min_lift = n_toxic / toxic_rate >= _MIN_LIFT * (n - n_toxic) / (1 - toxic_rate)
    top_cues = (
        sample.mapInArrow(
            lambda batches: chain.from_iterable(
                map(_count_cues, split_batches(batches, "text"))
            ),
            "cue string, n long, n_toxic long",
        )
        .groupBy("cue")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .filter(has_min_lift & (g_stat >= _MIN_EVIDENCE))
        .select("cue", g_stat.alias("evidence"))
        .orderBy(F.desc("evidence"), "cue")
        .take(MAX_CUES)
    )
    return _pool_cues_by_stem(dict(top_cues))


def _pool_cues_by_stem(g_stats: dict[str, float]) -> tuple[pa.Array, np.ndarray]:
    """Drop non-significant cues that have a significant stem, so their words match the stem."""
    significant_cues = {
        cue for cue, g_stat in g_stats.items() if g_stat >= _EVEN_EVIDENCE
    }
    cues = [
        cue
        for cue in g_stats
        if cue in significant_cues
        or significant_cues.isdisjoint(f"{cue[:length]}-" for length in _STEM_LENGTHS)
    ]
    return pa.array(cues, pa.string()), np.array([g_stats[cue] for cue in cues])


def _build_cue_bags(texts: pa.Array, cues: pa.Array) -> tuple:
    sentences, offsets = _split_sentences(texts)
    sentence_indices, cue_indices = _find_cues(sentences, cues)
    doc_indices = offsets_to_parent_indices(offsets)[sentence_indices]
    sentence_nos = sentence_indices - offsets[doc_indices]
    return (
        np.diff(offsets),
        build_list_array(sentence_nos, doc_indices, len(texts)),
        build_list_array(cue_indices, doc_indices, len(texts)),
    )


def _fit(bags: pa.Table, cues: pa.Array, g_stats: np.ndarray) -> ToxicityModel:
    """Maximise the penalised likelihood of the labels. Sentences without cues are only counted.

    An L1 penalty removes uninformative cues. It would also remove a toxic term that only occurs
    alongside another, so significant cues that are rare in non-toxic documents instead get an L2
    penalty towards a prior weight that grows with their G-statistic.
    """
    is_toxic = bags["label"].to_numpy() == 1
    observed, cue_indices = np.unique(
        pc.list_flatten(bags["cues"]).to_numpy(), return_inverse=True
    )
    cues, g_stats = cues.take(observed), g_stats[observed]
    sentence_keys = pc.list_parent_indices(bags["cues"]).to_numpy() << 32
    sentence_keys |= pc.list_flatten(bags["sentence_nos"]).to_numpy()
    unique_keys, sentence_indices = np.unique(sentence_keys, return_inverse=True)
    doc_indices = unique_keys >> 32
    n_without_cues = bags["n_sentences"].to_numpy() - np.bincount(
        doc_indices, minlength=len(bags)
    )
    purity = np.bincount(
        cue_indices, is_toxic[doc_indices[sentence_indices]]
    ) / np.bincount(cue_indices)
    is_reliable = (g_stats >= _EVEN_EVIDENCE) & (purity >= _MIN_PURITY)
    prior_weights = np.log(g_stats / _EVEN_EVIDENCE) - _QUIET_BIAS

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, bias, leak = params[:-2], *params[-2:]
        logits = bias + np.bincount(sentence_indices, weights[cue_indices])
        hazards = np.bincount(doc_indices, softplus(logits), len(bags))
        hazards += n_without_cues * softplus(bias) + softplus(leak)
        hazard_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1)
        logit_grad = hazard_grad[doc_indices] * sigmoid(logits)
        penalty_grad = np.where(is_reliable, _RIDGE * (weights - prior_weights), _LASSO)
        return np.r_[
            np.bincount(cue_indices, logit_grad[sentence_indices], len(cues))
            + penalty_grad,
            logit_grad.sum()
            + hazard_grad @ n_without_cues * sigmoid(bias)
            + 10 * (bias - _QUIET_BIAS),
            hazard_grad.sum() * sigmoid(leak) + leak - _RARE_LEAK,
        ]

    initial_params = np.r_[
        prior_weights - 10 * (1 - purity**4), _QUIET_BIAS, _RARE_LEAK
    ]
    lower_bounds = np.r_[np.zeros(len(cues)), -np.inf, -np.inf]
    params = minimise_adam(
        gradient, initial_params, steps=300, rate=0.3, floor=lower_bounds
    )
    weights, (bias, leak) = params[:-2], params[-2:].tolist()
    # Non-significant cues with small weights only fit label noise, and accumulate in long texts.
    selected = np.flatnonzero(
        np.where(g_stats >= _EVEN_EVIDENCE, weights > 0, weights + bias > -1)
    )
    return ToxicityModel(cues.take(selected), weights[selected], bias, leak)
