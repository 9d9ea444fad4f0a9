"""Built-in corpus jobs. Each takes ``(spark, sf_dir)`` and reads its tables from that directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    when,
)

from featurewatch.llm import packing, quality_rules, search, secret_scan
from featurewatch.llm.bpe import BytePairCodec, count_ids
from featurewatch.llm.host_reputation import UrlRule, fit_reputation, classify_urls
from featurewatch.llm.inputs import is_held_out, read_corpus_table, training_texts
from featurewatch.llm.minhash import SimilarityConfig
from featurewatch.llm.near_duplicates import near_duplicate_groups
from featurewatch.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from featurewatch.llm.toxicity import fit_toxicity_model, score_toxicity

END_OF_DOCUMENT = 2
QUERY_STRIDE, NEIGHBOURS = 50, 5
# Static allow/block rules for the crawl. These override host reputation.
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Matches script, style and boilerplate elements with their content, then any other tag.
MARKUP_PATTERN = r"(?is)<(script|style|head|nav|footer)\b.*?(?:</\1>|\z)|<[^<>]*>"


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on positive labels and the unlabelled corpus."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scored = score_quality(docs, quality_model(spark, docs, sf_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of those matching a known pattern."""
    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_corpus_table(spark, sf_dir, "documents")
    return docs.withColumn(
        "secrets", secret_scan.SecretScanner().find(col("text"))
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return the position of each piece."""
    return build_packed_layout(read_corpus_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantized inner product, excluding itself."""
    vectors = search.quantize(read_corpus_table(spark, sf_dir, "embeddings"))
    return search.top_k_search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    codec, ids = BytePairCodec(), col("ids")
    encoded = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", codec.encode(col("text")).alias("ids")
    )
    return encoded.select(
        "doc_id",
        count_ids(ids).alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2(codec.decode(ids), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's quality-rule failure rate."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    evaluated = pages.select(
        "url",
        quality_rules.evaluate_text(regexp_replace("html", MARKUP_PATTERN, "\n")).alias(
            "quality"
        ),
    )
    # Leave very short pages unlabelled, since they carry no signal about their host.
    is_bad = when(
        ~array_contains("quality.failed_rules", "too_short"), ~col("quality.kept")
    )
    verdicts = classify_urls(
        pages.select("page_id", "url"), fit_reputation(evaluated, is_bad), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labelled documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = fit_toxicity_model(training_texts(spark, docs, sf_dir, "toxic", (0, 1)))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents at 80% Jaccard similarity on four-word shingles, marking each group's lowest id as kept."""
    return near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's text metrics and list the quality rules it fails."""
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rules = lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.apply_rules(
        read_corpus_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        *[f"quality.{name}" for name in count_fields],
        arrays_overlap("quality.failed_rules", base_rules).alias("base_failed"),
        "quality.kept",
        array_join("quality.failed_rules", ",").alias("failed_rules"),
    )


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> QualityModel:
    """Fit a quality model using documents labelled good as positives and all of ``docs`` as unlabelled data."""
    return fit_quality_model(training_texts(spark, docs, sf_dir, "quality", (1,)), docs)


def build_packed_layout(docs: DataFrame) -> DataFrame:
    """Return the packed position of each piece of ``docs``. A checksum replaces the token ids to avoid shuffling them."""
    pieces = packing.chunk_documents(docs, BytePairCodec(), END_OF_DOCUMENT)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
