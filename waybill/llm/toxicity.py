"""Toxicity scoring of deobfuscated documents.

A word's features are the word itself and its prefixes, which generalize to inflections and
compounds missing from the labelled data. Each feature is weighted by a conservative estimate of how
much more frequent it is in toxic text, and a word takes its maximum feature weight. A text's
evidence score is the L2 norm of its distinct words' weights, so a few clear insults outweigh many
ambiguous or repeated words. Logistic regression maps that score and text length to a probability.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lit,
    log,
    sqrt,
    xxhash64,
)

from waybill.llm.arrays import WordCache
from waybill.llm.corpus import deduplicate_by_id, sanitize_utf8
from waybill.llm.deobfuscation import Restorer
from waybill.llm.tasks import Columns, map_slices, map_values
from waybill.scratch import materialize, scratch_scope

THRESHOLD = 0.5
MAX_EXAMPLES = 20_000
MAX_FEATURES = 50_000

_SHORTEST_STEM, _LONGEST_STEM = 3, 8
# A feature's toxic-to-clean frequency ratio must exceed this minimum by this many standard errors.
_LEAST_RATIO, _STANDARD_ERRORS = 2.0, 2.0
_RIDGE, _NEWTON_STEPS = 0.3, 50


def _extract_word_features(word: str) -> list[str]:
    prefixes = [
        word[:n] for n in range(_SHORTEST_STEM, min(len(word), _LONGEST_STEM) + 1)
    ]
    return [*prefixes, f"{word} "]


class Lexicon:
    """Toxicity weights for word and prefix features."""

    def __init__(self, weights: Mapping[str, float]):
        self.weights = weights

    @cached_property
    def _weights_of(self) -> WordCache:
        def compute_word_weights(words: pa.Array) -> pa.Array:
            word_features = map(
                _extract_word_features, words.to_numpy(zero_copy_only=False)
            )
            matches = (
                filter(None, map(self.weights.get, features))
                for features in word_features
            )
            return pa.array(
                [max(weights, default=0) for weights in matches], pa.float32()
            )

        return WordCache(compute_word_weights)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return the evidence score and log(1 + word count) of each deobfuscated text."""
        word_lists = pc.ascii_split_whitespace(texts)
        weights = self._weights_of(word_lists.flatten()).to_numpy()
        hits = np.flatnonzero(weights)
        row_ids = word_lists.offsets.to_numpy().searchsorted(hits, "right") - 1
        word_ids = (
            word_lists.flatten().take(hits).dictionary_encode().indices.to_numpy()
        )
        unique_indices = np.unique(row_ids << 32 | word_ids, return_index=True)[1]
        squared_norms = np.bincount(
            row_ids[unique_indices], weights[hits[unique_indices]] ** 2, len(word_lists)
        )
        return np.column_stack(
            [np.sqrt(squared_norms), np.log1p(word_lists.value_lengths())]
        )


def _logistic(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((coefficients[0] + features @ coefficients[1:]) / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Picklable model returned by ``fit_toxicity``, used to score new texts."""

    restorer: Restorer
    lexicon: Lexicon
    coefficients: np.ndarray

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability, from 0 to 1, that each row's text is toxic.

        Null text is scored as an empty string, and long text is never truncated. Rows are scored
        independently, so duplicates and other columns have no effect.
        """
        broadcast_model = spark.sparkContext.broadcast(self)

        def score_toxicity(texts: pa.Array) -> np.ndarray:
            model = broadcast_model.value
            features = model.lexicon.features(model.restorer.restore(texts))
            return _logistic(features, model.coefficients)

        return map_values(spark, sanitize_utf8(text), score_toxicity, "double")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, restorer: Restorer, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents with their ``toxic`` label and deobfuscated text."""
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = materialize(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    sampled_docs = deduplicate_by_id(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    broadcast_restorer = docs.sparkSession.sparkContext.broadcast(restorer)

    def restore(texts: pa.Array) -> pa.Array:
        return broadcast_restorer.value.restore(texts)

    restored_text = map_values(
        docs.sparkSession, sanitize_utf8("text"), restore, "string"
    )
    examples = materialize(
        sampled_docs.select("doc_id", "toxic", restored_text.alias("text"))
    )
    broadcast_restorer.destroy()
    return examples


def _feature_weight(
    toxic_count: Column, clean_count: Column, toxic_total: int, clean_total: int
) -> Column:
    min_toxic_rate = (toxic_count - _STANDARD_ERRORS * sqrt(toxic_count)) / (
        toxic_total + 1
    )
    max_clean_rate = (clean_count + _STANDARD_ERRORS * sqrt(clean_count) + 1) / (
        clean_total + 1
    )
    return log(greatest(min_toxic_rate / max_clean_rate / _LEAST_RATIO, lit(1.0)))


def _build_lexicons(examples: DataFrame, max_features: int) -> list[Lexicon]:
    """Build the full lexicon and its leave-one-out variants for toxic and clean examples."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        word_lists = pc.ascii_split_whitespace(batch["text"])
        encoded = word_lists.flatten().dictionary_encode()
        row_ids = pc.list_parent_indices(word_lists).to_numpy()
        row_word_pairs = pc.unique(
            row_ids << 32 | encoded.indices.to_numpy()
        ).to_numpy()
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_word_pairs >> 32]
        ids_by_class = (
            row_word_pairs[mask] & 0xFFFFFFFF for mask in (is_toxic, ~is_toxic)
        )
        return encoded.dictionary, *(
            np.bincount(ids, minlength=len(encoded.dictionary)) for ids in ids_by_class
        )

    def list_word_features(words: pa.Array) -> list[list[str]]:
        return [
            _extract_word_features(word) if word else []
            for word in words.to_numpy(zero_copy_only=False)
        ]

    sum_exprs = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    word_counts = map_slices(
        examples, count_words, "word string, toxic long, clean long"
    )
    word_counts = materialize(word_counts.groupBy("word").agg(*sum_exprs))
    totals = word_counts.agg(*sum_exprs).fillna(0).first()
    toxic_count = col("toxic")
    clean_count = col("clean")
    feature = explode(
        map_values(
            examples.sparkSession, col("word"), list_word_features, "array<string>"
        )
    )
    features = word_counts.withColumn("cue", feature).groupBy("cue").agg(*sum_exprs)
    features = features.filter(toxic_count > 0).select(
        "cue",
        _feature_weight(toxic_count, clean_count, *totals),
        _feature_weight(toxic_count - 1, clean_count, *totals),
        _feature_weight(toxic_count, greatest(clean_count - 1, lit(0)), *totals).alias(
            "greatest"
        ),
    )
    top_features = (
        features.filter("greatest > 0")
        .orderBy(desc("greatest"), "cue")
        .limit(max_features)
    )
    names, *weight_columns = (
        column.to_pylist() for column in top_features.toArrow().columns
    )
    return [Lexicon(dict(zip(names, weights))) for weights in weight_columns]


def _fit_logistic_regression(
    examples: DataFrame, toxic_loo_lexicon: Lexicon, clean_loo_lexicon: Lexicon
) -> np.ndarray:
    """Fit on leave-one-out (LOO) features, so each example is treated like unseen text."""

    def featurize(batch: pa.RecordBatch) -> Columns:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        features = np.zeros((len(batch), 2))
        for mask, lexicon in (
            (is_toxic, toxic_loo_lexicon),
            (~is_toxic, clean_loo_lexicon),
        ):
            features[mask] = lexicon.features(batch["text"].filter(mask))
        return batch["doc_id"], is_toxic, *features.T

    schema = "doc_id long, toxic boolean, evidence double, words double"
    feature_table = map_slices(examples, featurize, schema).toArrow().sort_by("doc_id")
    _, labels, *features = (column.to_numpy() for column in feature_table.columns)
    design = np.column_stack([np.ones(len(labels)), *features])
    coefficients = np.zeros(3)
    # The L2 penalty shrinks towards a prior that classifies every text as non-toxic.
    prior = np.array([-1.0, 0.0, 0.0])
    for _ in range(_NEWTON_STEPS):
        probabilities = _logistic(design[:, 1:], coefficients)
        gradient = design.T @ (probabilities - labels) + _RIDGE * (coefficients - prior)
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + _RIDGE * np.eye(3)
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit the deobfuscator on all documents and the toxicity classifier on the labelled ones.

    ``labels`` has columns doc_id and toxic (1 or 0). The classifier is fitted on a pseudo-random
    sample of at most ``max_examples`` labelled documents and has at most ``max_features`` weights.

    Null labels and labels with no matching document are ignored. A document with conflicting
    labels is treated as toxic. Examples are deduplicated by doc_id, keeping the greatest text. With
    no examples (e.g. empty inputs), every text gets the same score, below THRESHOLD. Other columns
    are ignored.
    """
    restorer = Restorer.fit(docs)
    with scratch_scope():
        examples = _sample_training_examples(docs, labels, restorer, max_examples)
        lexicon, *loo_lexicons = _build_lexicons(examples, max_features)
        return ToxicityModel(
            restorer, lexicon, _fit_logistic_regression(examples, *loo_lexicons)
        )
