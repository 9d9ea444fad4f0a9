"""Rule-based quality filtering: threshold rules compiled into a single projection of built-in functions.

The filter uses no shuffles, generators or Python UDFs, so it runs in the same stage as the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from featurewatch.functions.columns import column
from featurewatch.llm.expressions import let, null_to_empty

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
WHITESPACE = " \t\n\x0b\x0c\r"
# The most common function words in English, German, French, Spanish, Portuguese and Italian.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this from are have not or an you
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    le la les de un une et en du est que qui dans pour pas sur au ce il
    el los las y del se por con no una su para es al lo
    o os do da em um com não e di che per non della
""".split()


class Rule(NamedTuple):
    """Inclusive bounds on a text metric. The rule is skipped for texts with fewer than ``min_words`` words."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


BASE_RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repeats_itself", "repeat_word_ratio", high=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "mean_word_length", low=2, high=15),
    Rule("many_symbols", "symbol_ratio", high=0.08),
    Rule("few_stop_words", "stop_word_ratio", low=0.02, min_words=50),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
    Rule("mostly_bullets", "bullet_line_ratio", high=0.9),
    Rule("cut_off_lines", "ellipsis_line_ratio", high=0.5),
    Rule("short_lines", "words_per_line", low=2),
)
# Numerator and denominator of each ratio. A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = frozenset(count for ratio in RATIOS.values() for count in ratio)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add or replace ``quality``, the struct returned by :func:`evaluate_text`. No rows are dropped."""
    return docs.withColumn(
        "quality", evaluate_text(column(text_col), rules, stop_words)
    )


def evaluate_text(
    text: Column, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct with a full text's ``COUNTS``, ``failed_rules`` (rule names) and ``kept`` (true if none failed).

    Each rule checks a metric from ``COUNTS`` or ``RATIOS``. Words are split on ASCII whitespace and lines on line
    feeds; blank lines are ignored. A line is a duplicate if it equals an earlier one. A word is repeated if it is in
    an n-gram of ``REPEAT_WINDOW`` words that occurs more than once. Null is treated as empty, so all counts are 0.
    """
    if unknown_metrics := {rule.measure for rule in rules} - COUNTS - set(RATIOS):
        raise ValueError(
            f"there is no measure named {', '.join(sorted(unknown_metrics))}"
        )

    def add_rule_results(counts: Column) -> Column:
        rule_names = array(
            *[when(_violates_rule(rule, counts), rule.name) for rule in rules]
        ).cast("array<string>")
        failed_rules = array_compact(rule_names)
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return let(
        let(null_to_empty(text), lambda full_text: _text_counts(full_text, stop_words)),
        add_rule_results,
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = counts[numerator] / greatest(counts[denominator], lit(1))
    else:
        value = counts[rule.measure]
    return (counts["n_words"] >= rule.min_words) & (
        (value < lit(rule.low)) | (value > lit(rule.high))
    )


def _text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(values, predicate))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_stop_words": count_matching(
                words, lambda word: lower(word).isin(*stop_words)
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching(
                lines, lambda line: substring(ltrim(line), 1, 2).isin("- ", "* ", "• ")
            ),
            "n_ellipsis_lines": count_matching(
                lines, lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(r"\S+"), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE)) != ""
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-gram windows. The sort only runs for texts that have duplicates."""
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))

    def count_covered_words(windows: Column) -> Column:
        by_content = sort_array(
            transform(
                windows, lambda text, i: struct(text.alias("text"), i.alias("at"))
            )
        )
        has_duplicates = size(array_distinct(windows)) < size(windows)
        return when(
            has_duplicates,
            let(let(by_content, _duplicate_window_starts), _length_of_union),
        ).otherwise(0)

    all_windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return when(
        size(words) > REPEAT_WINDOW, let(all_windows, count_covered_words)
    ).otherwise(0)


def _duplicate_window_starts(by_content: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return (window.text == get(by_content, i - 1).text) | (
            window.text == get(by_content, i + 1).text
        )

    return sort_array(F.filter(by_content, is_duplicate)["at"])


def _length_of_union(starts: Column) -> Column:
    """Count the words in the union of the windows, truncating each at the next start to avoid double counting."""
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(lengths, lit(0), lambda acc, x: acc + x)
