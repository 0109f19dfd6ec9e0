"""Toxicity classifier using multiple-instance learning: trained on document labels, scores sentences.

A sentence's toxicity probability is a logistic function of its cues (hashed words and stems that
indicate toxicity), and a document is toxic if any of its sentences is. This is the noisy-OR model of
Maron and Lozano-Pérez, "A Framework for Multiple-Instance Learning" (1998):

    P(toxic) = 1 - (1 - leak) * product of (1 - P(sentence is toxic))

The leak is the baseline probability not explained by any sentence. Sentences without cues contribute
nothing, so document length neither inflates a clean document's score nor dilutes a toxic sentence.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, log
from pyspark.sql.types import ArrayType

from depositcast.llm.documents import DOC_KEY_SCHEMA, select_texts, text_or_empty
from depositcast.llm.fitting import (
    sample_by_label,
    minimise_with_adam,
    sigmoid,
    softplus,
)
from depositcast.llm.kernels.batches import split_by_text_size
from depositcast.llm.kernels.ragged import Ragged, build_struct_lists, positions_to_rows
from depositcast.llm.kernels.words import ALPHANUMERIC_TABLE, Words
from depositcast.schemas import DOUBLE, LONG, build_struct

_SENTENCES_TYPE = ArrayType(build_struct(start=LONG, end=LONG, score=DOUBLE))
TOXICITY_SCORES_SCHEMA = build_struct(
    DOC_KEY_SCHEMA, score=DOUBLE, offending=_SENTENCES_TYPE
)

# Word prefixes of these byte lengths are used as extra features, so that inflected forms match.
_STEM_BYTE_LENGTHS = (4, 5)
# Sentence logit before any cue weights are added.
_BIAS = -8.0
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"
_PREFILTER_BITS = 20

_FEATURE_COUNTS_SCHEMA = build_struct(feature=LONG, documents=LONG, toxic=LONG)
_BAGS_SCHEMA = build_struct(
    text_hash=LONG,
    label=LONG,
    weight=DOUBLE,
    sentences=ArrayType(LONG),
    cues=ArrayType(LONG),
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. At most `documents_per_class` documents are sampled per class.

    Up to `max_cues` words and stems are selected as cues. Each one's association with the toxic
    class must have a log-likelihood ratio of at least `min_evidence`, because spurious cues would
    accumulate in long texts.
    `sparsity` is the L1 penalty, which prunes redundant cues. `dropout` is the fraction of sentences
    in toxic documents that is masked at each step, so that a real cue is not pruned just because it
    co-occurs with others.
    """

    documents_per_class: int = 10_000
    max_cues: int = 20_000
    min_evidence: float = 8.0
    sparsity: float = 0.2
    dropout: float = 0.5
    steps: int = 400
    seed: int = 0


class ToxicityModel(NamedTuple):
    """Fitted model: cue hashes in ascending order, their weights, and the leak as a logit."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a sentence-level model from `labels`, which has columns `doc_id` and `toxic` (0 or 1).

    Sampling, feature selection and cue extraction run in Spark; only the cues per sentence are
    collected to the driver. Null ids and labels are ignored, and an id with both labels is toxic.
    If either class has no examples, the model has no cues and gives every text the same score.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("long") > 0).alias("label")
    )
    sample = sample_by_label(
        docs, binary_labels, settings.documents_per_class, settings.seed
    )
    cues = _select_candidate_cues(sample, settings)
    weights, leak = _fit_noisy_or(_build_bags(sample, cues), len(cues), settings)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, toxicity `score` and `offending` sentences.

    `offending` lists the sentences scoring at least `sentence_threshold`, as code point offsets from
    the `start` of the first word to the `end` of the last. A sentence ends at a newline, or at ".",
    "!" or "?" followed by a space. Runs in one pass with no shuffle; scores depend only on the text.

    Null or empty texts get the leak probability, long texts are not truncated, and identical texts
    get the same score. Null ids and duplicate rows each produce an output row, other columns are
    ignored, and empty input gives an empty result.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cue_index = _CueIndex(model.cues)
        for batch in split_by_text_size(batches):
            parsed = _Sentences.of(batch["text"])
            scores, sentence_ids, sentence_scores = _predict_noisy_or(
                parsed, cue_index, model
            )
            is_offending = sentence_scores >= sentence_threshold
            offending = parsed.spans(
                sentence_ids[is_offending], sentence_scores[is_offending]
            )
            key_columns = batch.select(DOC_KEY_SCHEMA.names).columns
            yield pa.record_batch(
                [*key_columns, scores, offending], TOXICITY_SCORES_SCHEMA.names
            )

    return select_texts(docs).mapInArrow(score_partition, TOXICITY_SCORES_SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float) -> DataFrame:
    """Keep the rows whose `score_toxicity` score is below `toxic_from`, preserving all columns.

    Rows are scored inside the filter, so no join or shuffle is needed however many are dropped.
    """

    @arrow_udf(DOUBLE)
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cue_index = _CueIndex(model.cues)
        for batch in split_by_text_size(
            pa.record_batch({"text": column}) for column in columns
        ):
            scores, _, _ = _predict_noisy_or(
                _Sentences.of(batch["text"]), cue_index, model
            )
            yield pa.array(scores)

    return docs.filter(score(text_or_empty()) < toxic_from)


class _Sentences(NamedTuple):
    """Texts split into sentences. Sentence `s` starts at word `firsts[s]`, and text `t` at sentence
    `offsets[t]`. `folded` is the lowercased text, with code point positions preserved.
    """

    folded: Ragged
    words: Words
    firsts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "_Sentences":
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(column), _NON_ASCII_PUNCTUATION_PATTERN, " "
        )
        folded = Ragged.from_bytes(normalized)
        words = Words.of(normalized, ALPHANUMERIC_TABLE)
        data = folded.values
        is_end = data == ord("\n")
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_end[1:] |= is_terminator[:-1] & (data[1:] == ord(" "))
        is_first_word = np.zeros(len(words.starts) + 1, bool)
        is_first_word[np.searchsorted(words.starts, np.flatnonzero(is_end))] = True
        is_first_word[words.offsets] = True
        sentence_starts = np.flatnonzero(is_first_word)
        return cls(
            folded,
            words,
            sentence_starts,
            np.searchsorted(sentence_starts, words.offsets),
        )

    def features(self) -> np.ndarray:
        """Return one row per word, holding the word's hash and the hashes of its stems."""
        stems = [
            self.words.beginnings(size).hashes().values + size
            for size in _STEM_BYTE_LENGTHS
        ]
        return np.column_stack([self.words.hashes().values, *stems]).view(np.int64)

    def spans(self, sentence_ids: np.ndarray, scores: np.ndarray) -> pa.Array:
        """Return the code point spans and scores per text. `sentence_ids` must be ascending."""
        continuation_bytes = np.flatnonzero(self.folded.values & 0xC0 == 0x80)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        text_starts = to_code_point_offsets(
            self.folded.offsets[positions_to_rows(self.offsets, sentence_ids)]
        )
        return build_struct_lists(
            np.searchsorted(sentence_ids, self.offsets),
            start=to_code_point_offsets(self.words.starts[self.firsts[sentence_ids]])
            - text_starts,
            end=to_code_point_offsets(
                self.words.ends[self.firsts[sentence_ids + 1] - 1]
            )
            - text_starts,
            score=scores,
        )


class _CueIndex:
    """Cue lookup by binary search, after a prefilter on the low hash bits rejects most features."""

    def __init__(self, cues: np.ndarray):
        self._cues = cues
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[cues & (2**_PREFILTER_BITS - 1)] = True

    def find(self, parsed: _Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches, sorted by sentence."""
        features = parsed.features()
        n_cues = max(len(self._cues), 1)
        candidates = np.flatnonzero(self._sieve[features & (2**_PREFILTER_BITS - 1)])
        cue_ids = np.searchsorted(self._cues, features.take(candidates)) % n_cues
        is_cue = self._cues[cue_ids] == features.take(candidates)
        sentence_ids = positions_to_rows(
            parsed.firsts, candidates[is_cue] // features.shape[1]
        )
        return np.divmod(np.unique(sentence_ids * n_cues + cue_ids[is_cue]), n_cues)


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Convert each sentence's summed cue weights to a hazard, -log(1 - p), which is additive under
    noisy-OR. Hazards are shifted so that a sentence without cues has zero."""
    return softplus(_BIAS + weight_sums) - softplus(_BIAS)


def _predict_noisy_or(
    parsed: _Sentences, cue_index: _CueIndex, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's toxicity probability, the sentences with cues, and their probabilities."""
    sentence_ids, cue_ids = cue_index.find(parsed)
    matched_sentences, inverse = np.unique(sentence_ids, return_inverse=True)
    hazards = _compute_hazards(np.bincount(inverse, model.weights[cue_ids]))
    total_hazards = Ragged(
        hazards, np.searchsorted(matched_sentences, parsed.offsets)
    ).sums()
    return (
        -np.expm1(-total_hazards - softplus(model.leak)),
        matched_sentences,
        -np.expm1(-hazards),
    )


def _select_candidate_cues(sample: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """Select the features that occur at least four times as often in toxic documents as in clean
    ones and pass the log-likelihood ratio test."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, 2**21):
            parsed = _Sentences.of(batch["text"])
            word_features = parsed.features()
            doc_features, _ = Ragged(
                word_features.ravel(), word_features.shape[1] * parsed.words.offsets
            ).distinct()
            features, inverse = np.unique(doc_features.values, return_inverse=True)
            is_toxic = np.repeat(batch["label"].to_numpy() == 1, doc_features.lengths)
            toxic_counts = np.bincount(inverse[is_toxic], minlength=len(features))
            yield pa.record_batch(
                [features, np.bincount(inverse), toxic_counts],
                _FEATURE_COUNTS_SCHEMA.names,
            )

    class_sizes = dict(sample.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return np.empty(0, np.int64)
    counts = (
        sample.mapInArrow(count_features, _FEATURE_COUNTS_SCHEMA)
        .groupBy("feature")
        .sum("documents", "toxic")
    )
    n_toxic = col("sum(toxic)")
    n_docs = col("sum(documents)")
    n_clean = n_docs - n_toxic

    def llr_term(observed: Column, label: int) -> Column:
        expected = n_docs * class_sizes[label] / sum(class_sizes.values())
        return observed * log(greatest(observed, lit(1)) / expected)

    llr = llr_term(n_toxic, 1) + llr_term(n_clean, 0)
    is_candidate = (n_toxic / class_sizes[1] >= 4 * n_clean / class_sizes[0]) & (
        llr >= settings.min_evidence
    )
    selected = (
        counts.filter(is_candidate)
        .orderBy(llr.desc(), "feature")
        .limit(settings.max_cues)
    )
    return np.sort(selected.toArrow()["feature"].to_numpy())


def _build_bags(sample: DataFrame, cues: np.ndarray) -> pa.Table:
    """Collect one bag per sampled document: its label, weight and (sentence, cue) pairs."""

    def extract_bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cue_index = _CueIndex(cues)
        for batch in split_by_text_size(batches):
            parsed = _Sentences.of(batch["text"])
            pairs = cue_index.find(parsed)
            offsets = np.searchsorted(pairs[0], parsed.offsets)
            lists = [Ragged(values, offsets).to_lists() for values in pairs]
            yield pa.record_batch(
                batch.select(_BAGS_SCHEMA.names[:3]).columns + lists, _BAGS_SCHEMA.names
            )

    bags = sample.mapInArrow(extract_bags, _BAGS_SCHEMA).toArrow()
    return bags.sort_by([("text_hash", "ascending"), ("label", "ascending")])


def _fit_noisy_or(
    bags: pa.Table, n_cues: int, settings: ToxicitySettings
) -> tuple[np.ndarray, float]:
    """Fit the non-negative cue weights and the leak by penalized maximum likelihood."""
    labels = bags["label"].to_numpy()
    sample_weights = bags["weight"].to_numpy()
    bag_sentences = Ragged.from_lists(bags["sentences"].combine_chunks())
    cue_ids = Ragged.from_lists(bags["cues"].combine_chunks()).values
    keys, sentence_ids = np.unique(
        bag_sentences.owners() << 32 | bag_sentences.values, return_inverse=True
    )
    bag_ids = keys >> 32
    rng = np.random.default_rng(settings.seed)
    dropout_rates = settings.dropout * labels[bag_ids]

    def total_hazard_gradient(hazards: np.ndarray, leak: float) -> np.ndarray:
        total_hazards = np.bincount(bag_ids, hazards, len(labels)) + softplus(leak)
        return sample_weights * np.where(
            labels == 1, np.exp(-total_hazards) / np.expm1(-total_hazards), 1
        )

    def gradient(params: np.ndarray) -> np.ndarray:
        weight_sums = np.bincount(sentence_ids, params[cue_ids])
        leak = params[-1]
        hazards = _compute_hazards(weight_sums)
        keep_mask = rng.random(len(bag_ids)) >= dropout_rates
        hazard_grad = (
            total_hazard_gradient(hazards * keep_mask, leak)[bag_ids] * keep_mask
        )
        logit_grad = hazard_grad * sigmoid(_BIAS + weight_sums)
        cue_grad = (
            np.bincount(cue_ids, logit_grad[sentence_ids], n_cues) + settings.sparsity
        )
        # A pseudo-count of one clean document keeps the leak low when there is no training data.
        return np.append(
            cue_grad, (total_hazard_gradient(hazards, leak).sum() + 1) * sigmoid(leak)
        )

    initial_params = np.append(np.full(n_cues, -_BIAS - 3), -3)
    lower_bounds = np.append(np.zeros(n_cues), _BIAS)
    fitted_params = minimise_with_adam(
        gradient, initial_params, settings.steps, rate=0.3, floor=lower_bounds
    )
    return fitted_params[:-1], float(fitted_params[-1])
