"""Test the quality rules against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from featurewatch.llm import jobs
from featurewatch.llm.quality_rules import Rule, apply_rules
from tests.llm.texts import generate_prose, words, split_words
from tests.support import assert_rows, count_nodes, final_plan, rows

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_repetitive_and_long_texts(docs):
    rng, fragments = random.Random(1), ["a "] * 25 + [*"b\n\n\r\t\x0b\x0c\xa0\x1c #|😀"]
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        "a " * 9,
        generate_prose(1, 100_000) + " " + generate_prose(1, 500),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)]
    result_df = apply_rules(docs(texts).withColumn("quality", lit("clash")))
    counts_df = result_df.select("doc_id", *[f"quality.{name}" for name in BASE_COUNTS])
    assert_rows(
        counts_df, [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    )


def test_each_rule_rejects_violating_text(docs):
    sentences = [generate_prose(n, 10) for n in range(9)]
    expected_failures = {
        generate_prose(1, 20): [],
        generate_prose(1, 19): ["too_short"],
        " ".join(words(1, 85) + words(1, 15)): [],
        " ".join(words(1, 84) + words(1, 16)): ["repeats_itself"],
        " ".join(word * 9 for word in words(1, 30)): ["odd_word_length"],
        " ".join(f"#{word}" for word in words(1, 30)): ["many_symbols"],
        " ".join(f"x{word}" for word in words(1, 60)): ["few_stop_words"],
        "\nmenu\nhome\n".join(sentences): ["repeated_lines"],
        "\n".join(f"- {line}" for line in sentences): ["mostly_bullets"],
        "\n".join(f"{line}.." for line in sentences): ["cut_off_lines"],
        "\n".join(words(1, 30)): ["short_lines"],
    }
    result_df = apply_rules(docs(expected_failures)).select(
        "text", "quality.failed_rules", "quality.kept"
    )
    assert_rows(
        result_df,
        [
            (text, failed_rules, not failed_rules)
            for text, failed_rules in expected_failures.items()
        ],
    )


def test_applies_custom_rules_and_rejects_unknown_metrics(docs):
    def get_passing_texts(texts, *rules):
        return rows(apply_rules(docs(texts), rules).filter("quality.kept"), "text")

    assert get_passing_texts(["a", "a b", None], Rule("long", "n_words", high=1)) == [
        ("a",),
        (None,),
    ]
    assert get_passing_texts([""]) == [("",)] and get_passing_texts([]) == []
    with pytest.raises(ValueError, match="no measure named beauty"):
        get_passing_texts([], Rule("ugly", "beauty"))


def test_physical_plan_is_single_projection_over_scan(spark, tiny_dir):
    plan = final_plan(apply_rules(spark.read.parquet(f"{tiny_dir}/documents.parquet")))
    assert count_nodes(plan, "Project") == 1
    assert not any(node in plan for node in ("Python", "Exchange", "Generate"))


def test_rule_verdicts_job_matches_reference_and_labels(spark, data_dir, corpus):
    verdicts_df = jobs.rule_verdicts(spark, data_dir)
    counts_by_doc = {n: reference_counts(text) for n, text in corpus.items()}
    expected = [
        (n, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        for n, counts in counts_by_doc.items()
    ]
    assert_rows(verdicts_df.drop("kept", "failed_rules"), expected)
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.99
