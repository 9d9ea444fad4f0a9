"""Toxicity detection using an SVM with a subsequence string kernel and the Nystroem approximation.

A single insult makes a sentence toxic, and a single toxic sentence makes a text toxic, regardless of length.
A sentence-level kernel would dilute that signal, so this is a multiple-instance SVM (Andrews, Tsochantaridis and
Hofmann, 2002): a sentence's margin is the maximum margin of its words. Every word in a clean sentence must fall
below the decision boundary, and at least one word in a toxic sentence (the witness) must fall above it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    octet_length,
    split,
    struct,
    xxhash64,
)

from featurewatch.functions.columns import column
from featurewatch.llm.batches import map_chunks, reduce_segments
from featurewatch.llm.expressions import sigmoid
from featurewatch.llm.frames import lookup_join, materialize
from featurewatch.llm.spellings import extract_normalized_words
from featurewatch.llm.string_kernel import Landmarks

SENTENCE_BREAK = r"(?<=\S\S[.!?])\s+|\n"
MAX_LANDMARKS = 768
MAX_TRAINING_WORDS = 1500
MINING_PASSES = 3
COST, DISGUISE_WEIGHT = 5.0, 0.03
MIN_CONTEXTS = 3
# Maps margins of +1 and -1 to scores of about 0.95 and 0.05.
SCORE_SLOPE = 3.0


class ToxicityModel(NamedTuple):
    """A trained SVM whose kernel expansion over ``landmarks`` is precomputed as a subsequence lookup ``table``."""

    landmarks: Landmarks
    table: np.ndarray
    bias: float

    def margin(self, text: Column) -> Column:
        """Return the maximum word margin in each text, or ``min(bias, -1)`` for text with no letters."""

        def compute_margins(texts: pa.Array) -> pa.Array:
            vocabulary, codes, offsets = extract_normalized_words(texts)
            word_margins = self.landmarks.evaluate(vocabulary, self.table) + self.bias
            return pa.array(
                reduce_segments(
                    np.maximum, word_margins[codes], offsets, min(self.bias, -1.0)
                )
            )

        return map_chunks(text, compute_margins, "double")


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``score`` (0 to 1, with the decision boundary at 0.5) and ``predicted`` (1 or 0).

    Null and empty texts get a low score. No rows are dropped.
    """
    scored = docs.withColumn(
        "score", sigmoid(SCORE_SLOPE * model.margin(column(text_col)))
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def fit_toxicity_model(
    labelled_df: DataFrame,
    label_col: str = "toxic",
    text_col: str = "text",
    max_landmarks: int = MAX_LANDMARKS,
    max_words: int = MAX_TRAINING_WORDS,
) -> ToxicityModel:
    """Train on sentences or longer texts with binary labels, where 1 means at least one sentence is toxic.

    Word counts and witness selection run in Spark. The SVM is fitted on the top ``max_words`` witnesses and up to
    ``max_words`` clean words, each weighted by its sentence count. Up to ``MINING_PASSES`` rounds of hard negative
    mining follow: Spark finds the ``max_words`` worst margin violations in the full clean vocabulary, and the SVM
    is refitted with those words added. Rows with a null label or text are ignored. If there are no toxic rows,
    the model classifies everything as clean.
    """
    sentences = materialize(_split_sentences(labelled_df, label_col, text_col))
    vocabulary = materialize(_word_counts(sentences))
    toxic_counts = _select_toxic_words(sentences, vocabulary, max_words)
    if not toxic_counts:
        return ToxicityModel(Landmarks([]), Landmarks([]).combine(np.empty(0)), -1.0)

    clean_words = vocabulary.filter("in_clean > 0").select("word", "in_clean")
    clean_counts = dict(
        clean_words.orderBy(desc("in_clean"), "word").limit(max_words).collect()
    )
    model = _train(toxic_counts, clean_counts, max_landmarks)
    for _ in range(MINING_PASSES):
        scored = clean_words.withColumn("margin", model.margin(col("word")))
        top_margin_rows = (
            scored.orderBy(desc("margin"), "word").limit(max_words).collect()
        )
        hard_negatives = {
            word: count for word, count, margin in top_margin_rows if margin > -1
        }
        if hard_negatives.keys() <= clean_counts.keys():
            break
        clean_counts = hard_negatives | clean_counts
        model = _train(toxic_counts, clean_counts, max_landmarks)
    return model


def _split_sentences(
    labelled_df: DataFrame, label_col: str, text_col: str
) -> DataFrame:
    """Return one row per sentence: ``text`` (source text hash), ``toxic`` (source label) and distinct ``words``."""

    def tokenize(texts: pa.Array) -> pa.Array:
        vocabulary, codes, offsets = extract_normalized_words(texts)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), vocabulary.take(codes)
        )

    text = column(text_col)
    label = column(label_col).cast("boolean")
    texts = (
        labelled_df.filter(label.isNotNull())
        .select(xxhash64(text), label, text)
        .toDF("text", "toxic", "content")
    )
    sentences = texts.select(
        "text", "toxic", explode(split("content", SENTENCE_BREAK)).alias("sentence")
    )
    words = array_distinct(map_chunks(col("sentence"), tokenize, "array<string>"))
    return sentences.select("text", "toxic", words.alias("words"))


def _word_counts(sentences: DataFrame) -> DataFrame:
    """Count sentences per word and label, deduplicating toxic sentences so that repeats add no evidence."""
    combined = (
        sentences.filter("toxic")
        .drop("text")
        .distinct()
        .union(sentences.filter("NOT toxic").drop("text"))
    )
    by_word = combined.select("toxic", explode("words").alias("word")).groupBy("word")
    return by_word.agg(
        count_if("toxic").alias("in_toxic"), count_if(~col("toxic")).alias("in_clean")
    )


def _select_toxic_words(
    sentences: DataFrame, vocabulary: DataFrame, max_words: int
) -> dict[str, int]:
    """Return the witness words for the toxic labels with their sentence counts, in descending order of evidence.

    Evidence is the log-likelihood ratio of a word's association with toxic texts. A word is a witness if it has
    the highest evidence in some toxic text. It also qualifies if its evidence exceeds the chance level for the
    vocabulary size and it co-occurs with several distinct witnesses. The co-occurrence check excludes rare words
    that only appear in near-duplicates of one toxic text.
    """
    toxic_total, clean_total, vocab_size = vocabulary.agg(
        F.sum("in_toxic"), F.sum("in_clean"), F.count("*")
    ).first()
    if not toxic_total:
        return {}
    base_rate = toxic_total / (toxic_total + clean_total + 1)
    toxic_rate = expr("in_toxic / (in_toxic + in_clean)")
    clean_term = coalesce(
        col("in_clean") * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    llr = col("in_toxic") * log(toxic_rate / base_rate) + clean_term
    candidates = materialize(
        vocabulary.filter(toxic_rate > (1 + base_rate) / 2).select(
            "word", "in_toxic", llr.alias("evidence")
        )
    )

    words = sentences.filter("toxic").select("text", explode("words").alias("word"))
    witnesses = (
        lookup_join(words, candidates, "word", octet_length("word") + 32, col("text"))
        .groupBy("text")
        .agg(collect_set(struct("evidence", "word", "in_toxic")).alias("suspects"))
        .select(array_max("suspects").word.alias("best"), "suspects")
        .select("best", inline("suspects"))
        .distinct()
        .groupBy("evidence", "word", "in_toxic")
        .agg(expr("bool_or(word = best) AS leads"), F.count("*").alias("contexts"))
        .filter(
            f"leads OR evidence > {math.log(vocab_size)} AND contexts >= {MIN_CONTEXTS}"
        )
    )
    return {
        row.word: row.in_toxic
        for row in witnesses.orderBy(desc("evidence"), "word")
        .limit(max_words)
        .collect()
    }


def _train(
    toxic_counts: dict[str, int], clean_counts: dict[str, int], max_landmarks: int
) -> ToxicityModel:
    """Fit the SVM on count-weighted words.

    The first words of each class are used as landmarks. Toxic landmarks are augmented with obfuscated variants.
    """
    obfuscated = {
        f"{word[:position]}_{word[position:]}": DISGUISE_WEIGHT * count / len(word)
        for word, count in list(toxic_counts.items())[: max_landmarks // 2]
        for position in range(1, len(word))
    }
    landmarks = Landmarks(
        list(dict.fromkeys([*list(toxic_counts)[: max_landmarks // 2], *clean_counts]))[
            :max_landmarks
        ]
    )
    # Nystroem: project by the inverse square root of the landmark kernel so inner products approximate the kernel.
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.kernel(landmarks.words))
    projection = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = (
        landmarks.kernel(pa.array([*toxic_counts, *obfuscated, *clean_counts]))
        @ projection
    )
    labels = np.repeat(
        [1.0, -1.0], [len(toxic_counts) + len(obfuscated), len(clean_counts)]
    )
    costs = COST * np.array(
        [*toxic_counts.values(), *obfuscated.values(), *clean_counts.values()], float
    )
    weights, bias = fit_linear_svm(features, labels, costs)
    return ToxicityModel(landmarks, landmarks.combine(projection @ weights), bias)


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise ``|w|^2 + (b + 1)^2 + sum(cost * hinge^2)`` using Newton's method.

    The bias is regularised towards -1, the clean class.
    """
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    targets = labels + 1

    def hinge_loss(coefs: np.ndarray) -> np.ndarray:
        return np.maximum(labels * (targets - design_matrix @ coefs), 0)

    def objective(coefs: np.ndarray) -> float:
        return coefs @ coefs + costs @ hinge_loss(coefs) ** 2

    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        support = hinge_loss(coefs) > 0
        weighted = design_matrix[support].T * costs[support]
        newton_coefs = np.linalg.solve(
            weighted @ design_matrix[support] + np.eye(len(coefs)),
            weighted @ targets[support],
        )
        previous_loss = objective(coefs)
        coefs = min(
            (coefs + (newton_coefs - coefs) / 2**halvings for halvings in range(12)),
            key=objective,
        )
        if objective(coefs) > previous_loss * (1 - 1e-7):
            break
    return coefs[:-1], float(coefs[-1] - 1)
