"""Document- and sentence-level toxicity detection, trained on document-level labels.

This is multiple-instance learning with a noisy-or (Maron and Lozano-Pérez, "A framework for
multiple-instance learning", NIPS 1997). A logistic model scores each sentence from its features,
and a document is clean only if every sentence is. Training uses only document labels and assigns
weight to the features that best explain them. A feature is a lowercase word, or a stem such as
``idio*``, which generalizes to word forms not seen in training.

Weights are non-negative and a sentence with no features scores zero, so harmless text never
accumulates a toxic score. Long texts are more likely to contain an ambiguous feature by chance, so
their sentences get lower prior odds.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.functions.lists import isin_sql
from tillhouse.llm.corpus import select_document_texts
from tillhouse.llm.tasks import map_rows, slice_batches

THRESHOLD = 0.3

_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。！？\s][^.!?。！？\n]*[.!?。！？]*")
_SHORTEST_STEM, _LONGEST_ENDING = 3, 4

_SENTENCE_LENGTH_CHARS = 64
_LEAST_LEAK, _MOST_LEAK = 1e-4, 0.1
# Feature selection thresholds: the minimum lift (frequency in toxic documents relative to clean
# ones) and the minimum G statistic.
_LEAST_LIFT, _LEAST_EVIDENCE = 4, 12.0
_L1_PENALTY, _L2_PENALTY = 0.3, 0.05
_STEPS, _STEP_SIZE = 300, 0.1

Example = tuple[str, bool]


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or classifier with feature ``weights`` and a ``leak`` term for unexplained toxicity."""

    weights: dict[str, float]
    leak: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``offending`` for every input row, regardless of its id.

        Scores range from 0 to 1. Null and empty texts get the minimum score. ``offending`` lists
        the sentences that reach ``threshold``, or the top-scoring ones if only the document does.
        Each entry has ``start`` and ``end`` character offsets and a sentence ``score``. Only the
        ``doc_id`` and ``text`` columns are read.
        """
        sentence_type = "struct<start: long, end: long, score: double>"
        return map_rows(
            docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
            lambda doc_id, text: [(doc_id, *self.judge(text, threshold))],
            f"doc_id long, score double, offending array<{sentence_type}>",
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows that score below ``threshold``, with all columns and without a shuffle."""

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                texts = batch["text"].to_pylist()
                yield batch.filter([self.judge(text)[0] < threshold for text in texts])

        return docs.mapInArrow(filter_batches, docs.schema)

    def judge(
        self, text: str | None, threshold: float = THRESHOLD
    ) -> tuple[float, list[tuple]]:
        """Return the toxicity score and offending sentences of a single text."""
        hazard, sentences = self.leak, []
        for span, features in self._lexicon.sentences(text or ""):
            sentence_hazard = float(
                _noisy_or_hazard(
                    _prior(text),
                    math.fsum(self.weights[feature] for feature in features),
                )
            )
            sentences.append((*span, -math.expm1(-sentence_hazard)))
            hazard += sentence_hazard
        score = -math.expm1(-hazard)
        max_sentence_score = max(
            (sentence_score for *_, sentence_score in sentences), default=0
        )
        cutoff = min(max_sentence_score, threshold) if score >= threshold else threshold
        return score, [sentence for sentence in sentences if sentence[2] >= cutoff]

    @cached_property
    def _lexicon(self) -> "_Lexicon":
        return _Lexicon(self.weights)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 32 << 20,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Fit a model to the documents for which ``labels`` has a ``doc_id`` and ``toxic`` (0 or 1).

    Training runs on the driver, using a deterministic sample of whole texts capped at
    ``max_documents`` and ``max_bytes`` in total. The model has at most ``max_features`` features.

    Ids are handled as in ``corpus.deduplicate_by_id``. Null labels are ignored, and conflicting
    labels resolve to toxic. Without toxic examples, the model flags nothing as toxic.
    """
    return _fit(_sample_examples(docs, labels, max_documents, max_bytes), max_features)


def _words(text: str) -> set[str]:
    return set(_WORD_PATTERN.findall(text.lower()))


def _word_features(word: str) -> list[str]:
    suffix_lengths = range(1, min(len(word) - _SHORTEST_STEM, _LONGEST_ENDING) + 1)
    return [word, *(f"{word[:-length]}*" for length in suffix_lengths)]


def _prior(text: str) -> float:
    """Return the prior log-odds that a sentence is toxic, based on the document's length."""
    return -math.log1p(len(text) / _SENTENCE_LENGTH_CHARS)


def _noisy_or_hazard(
    prior: np.ndarray | float, evidence: np.ndarray | float
) -> np.ndarray:
    """Return the negative log-probability that a sentence is clean, additive under a noisy-or."""
    return np.logaddexp(0, prior + evidence) - np.logaddexp(0, prior)


class _Lexicon:
    """Matches a fixed vocabulary of word and stem features against texts."""

    def __init__(self, features: Iterable[str]):
        self._known = set(features)
        self._heads = {feature[:_SHORTEST_STEM] for feature in self._known}

    def sentences(self, text: str) -> Iterator[tuple[tuple[int, int], set[str]]]:
        """Yield the span and matched features of each sentence with at least one match."""
        candidates = (
            word for word in _words(text) if word[:_SHORTEST_STEM] in self._heads
        )
        features_by_word = {
            word: features
            for word in candidates
            if (features := self._known.intersection(_word_features(word)))
        }
        for sentence in _SENTENCE_PATTERN.finditer(text) if features_by_word else []:
            if words := features_by_word.keys() & _words(sentence[0]):
                yield sentence.span(), set().union(*map(features_by_word.get, words))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int, byte_budget: int
) -> list[Example]:
    texts = select_document_texts(docs).where(F.octet_length("text") <= byte_budget)
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    candidates = (
        texts.select("doc_id", F.octet_length("text"))
        .join(doc_labels.dropna(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .take(max_documents)
    )
    sampled_labels = {}
    for doc_id, size, toxic in candidates:
        if size <= byte_budget:
            sampled_labels[doc_id] = toxic
            byte_budget -= size
    rows = sorted(texts.where(isin_sql("doc_id", sampled_labels)).collect())
    return [(text, sampled_labels[doc_id]) for doc_id, text in rows]


def _count_sentence_frequencies(examples: Sequence[Example], toxic: bool) -> Counter:
    """Count the distinct sentences containing each word, among examples with the given label."""
    counts, seen = Counter(), set()
    for text in (text for text, label in examples if label == toxic):
        for sentence in _SENTENCE_PATTERN.findall(text):
            if (key := xxh3_64_intdigest(sentence.encode())) not in seen:
                seen.add(key)
                counts.update(_words(sentence))
    return counts


def _select_candidate_features(
    examples: Sequence[Example], max_features: int
) -> list[tuple[float, str, float]]:
    """Return the top candidates as (G statistic, feature, log-odds of occurring in toxic text).

    Only a word's highest-scoring stem is considered, and only if it scores higher than the word.
    """
    word_counts = {
        toxic: _count_sentence_frequencies(examples, toxic) for toxic in (True, False)
    }
    counts = {True: Counter(), False: Counter()}
    totals = Counter()
    for toxic, feature_counts in counts.items():
        for word, count in word_counts[toxic].items():
            for feature in _word_features(word):
                totals[toxic] += count
                if toxic or feature in counts[True]:
                    feature_counts[feature] += count
    toxic_total = totals[True] + 1
    clean_total = totals[False] + 1

    def g_statistic(feature: str) -> float:
        toxic_count = counts[True][feature]
        clean_count = counts[False][feature]
        if toxic_count / toxic_total <= _LEAST_LIFT * clean_count / clean_total:
            return 0.0
        pooled_rate = (toxic_count + clean_count) / (toxic_total + clean_total)
        observed = (toxic_count, toxic_total), (clean_count, clean_total)
        return 2 * sum(
            count * math.log(count / total / pooled_rate)
            for count, total in observed
            if count
        )

    def log_odds(feature: str) -> float:
        return math.log((counts[True][feature] + 1) / (counts[False][feature] + 1))

    features = {
        *word_counts[True],
        *(max(_word_features(word), key=g_statistic) for word in word_counts[True]),
    }
    ranked = sorted(
        ((g_statistic(feature), feature, log_odds(feature)) for feature in features),
        reverse=True,
    )
    return [
        candidate
        for candidate in ranked[:max_features]
        if candidate[0] >= _LEAST_EVIDENCE
    ]


class _EncodedDocuments:
    """Documents encoded as bags of sentences, with each sentence a set of feature indices."""

    def __init__(self, examples: Sequence[Example], features: Sequence[str]):
        feature_to_index = {feature: i for i, feature in enumerate(features)}
        lexicon = _Lexicon(features)
        sentences = [
            (doc_index, sorted(map(feature_to_index.get, matched_features)))
            for doc_index, (text, _) in enumerate(examples)
            for _, matched_features in lexicon.sentences(text)
        ]
        self._is_toxic = np.array([toxic for _, toxic in examples])
        self._document = np.array([doc_index for doc_index, _ in sentences])
        self._prior = np.array([_prior(text) for text, _ in examples])[self._document]
        self._sentence = np.repeat(
            range(len(sentences)), [len(indices) for _, indices in sentences]
        )
        self._cue = np.array([i for _, indices in sentences for i in indices])

    def gradient(self, weights: np.ndarray, leak: float) -> tuple[np.ndarray, float]:
        """Return the gradient of the negative log-likelihood and an updated leak estimate."""
        is_toxic = self._is_toxic
        evidence = np.bincount(self._sentence, weights[self._cue])
        hazard = leak + np.bincount(
            self._document, _noisy_or_hazard(self._prior, evidence), len(is_toxic)
        )
        hazard_grad = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        evidence_grad = hazard_grad[self._document] / (
            1 + np.exp(-self._prior - evidence)
        )
        weight_grad = np.bincount(
            self._cue, evidence_grad[self._sentence], len(weights)
        )
        return weight_grad, leak * float((1 - hazard_grad[is_toxic]).sum()) / len(
            is_toxic
        )


def _fit(examples: Sequence[Example], max_features: int) -> ToxicityModel:
    """Fit the model using projected gradient descent with Adam-style per-feature step sizes.

    An L1 penalty removes weakly supported features that others explain away. An L2 penalty shrinks
    each weight towards its feature's log-odds, so a strong feature gets weight even if it only ever
    occurs alongside others.
    """
    candidates = _select_candidate_features(examples, max_features)
    if not candidates:
        return ToxicityModel({}, _LEAST_LEAK)
    g_statistics, features, log_odds = zip(*candidates)
    encoded_docs = _EncodedDocuments(examples, features)
    l1_penalties = _L1_PENALTY * (_LEAST_EVIDENCE / np.array(g_statistics)) ** 3
    prior_weights = np.maximum(log_odds, 0)
    weights, momentum, second_moment = np.zeros((3, len(features)))
    leak = _MOST_LEAK
    for step_size in np.linspace(_STEP_SIZE, 0, _STEPS):
        grad, leak = encoded_docs.gradient(weights, leak)
        grad += l1_penalties + _L2_PENALTY * (weights - prior_weights)
        momentum += 0.2 * (grad - momentum)
        second_moment += 0.1 * (grad**2 - second_moment)
        weights = np.maximum(
            weights - step_size * momentum / np.sqrt(second_moment + 0.01), 0
        )
        leak = min(max(leak, _LEAST_LEAK), _MOST_LEAK)
    return ToxicityModel(
        {feature: w for feature, w in zip(features, weights.tolist()) if w > 0}, leak
    )
