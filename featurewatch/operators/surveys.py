"""Sample size calculation and sampling for a table of requests, each with its own confidence and margin.

Requests have ``confidence`` and ``margin`` columns, in percent; nulls fall back to the defaults. An
invalid request gets an error code in ``status`` and does not affect the other requests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from featurewatch.functions.columns import column, columns, require_columns
from featurewatch.functions.randomness import DEFAULT_SEED, ticket
from featurewatch.functions.sample_size import (
    DEFAULT_CONFIDENCE,
    DEFAULT_MARGIN,
    precision_error_code,
    sample_size,
)
from featurewatch.operators.joins import null_safe_join
from featurewatch.operators.ranking import rank_rows
from featurewatch.sources.scratch import pin

STATUS_OK = "ok"
# Generate each request's draws in chunks of this size to distribute large samples across tasks.
DRAWS_PER_PIECE = 10_000


@dataclass(frozen=True)
class RequestedSamples:
    """The result of :func:`draw_requested_samples`.

    Attributes:
        members: one row per request and sampled member, with ``population`` and ``sample_size``.
        refused: the rejected requests; ``reason`` is bad_confidence, bad_margin or no_members.
    """

    members: DataFrame
    refused: DataFrame


def requested_sample_sizes(requests_df: DataFrame) -> DataFrame:
    """Add ``status`` and ``sample_size`` to requests that specify their ``population``."""
    require_columns(requests_df, ["population", "confidence", "margin"])
    population = col("population")
    return _with_status_and_sample_size(
        requests_df, when(population.isNull() | (population < 0), "bad_population")
    )


def draw_requested_samples(
    requests_df: DataFrame,
    members_df: DataFrame,
    *,
    request_col: str,
    by: Sequence[str],
    member_col: str,
    seed: int = DEFAULT_SEED,
) -> RequestedSamples:
    """Draw a separate random sample for each request from the members of its group.

    Joining each request to every member of its group would be quadratic for hot keys. Instead, members
    are indexed once in random order, and each request generates only the indices it samples. The cost
    scales with the number of members plus the output size.

    Args:
        members_df: the sampling frame, listing members by group. May contain duplicates. Rows with a
            null group key or member are ignored.
    """
    require_columns(requests_df, [request_col, *by, "confidence", "margin"])
    keys = columns(by)
    member_id = column(member_col)
    request_id = column(request_col)

    indexed_df = rank_rows(
        _get_eligible_members(members_df, by, member_col).distinct(),
        [ticket(seed, *keys, member_id), member_id],
        by=by,
    )
    populations_df = indexed_df.groupBy(*keys).agg(count("*").alias("population"))

    joined_df = null_safe_join(
        requests_df.select(request_id, *keys, "confidence", "margin"),
        populations_df,
        by,
        "left",
    )
    status_df = pin(
        _with_status_and_sample_size(
            joined_df, when(col("population").isNull(), "no_members")
        )
    )
    valid_df = status_df.filter(col("status") == STATUS_OK).select(
        request_id, *keys, "population", "sample_size"
    )
    draws_df = _explode_draws(valid_df, request_id).withColumn(
        "place", _sampled_member_index(request_id, seed)
    )
    # Force a sort-merge join: Spark's size estimates ignore generators, so it would broadcast the exploded draws.
    sample_df = null_safe_join(draws_df, indexed_df.hint("merge"), [*by, "place"])
    return RequestedSamples(
        members=sample_df.select(request_id, member_id, "population", "sample_size"),
        refused=status_df.filter(col("status") != STATUS_OK).select(
            request_id, col("status").alias("reason")
        ),
    )


def get_rejected_requests(
    requests_df: DataFrame,
    members_df: DataFrame,
    *,
    request_col: str,
    by: Sequence[str],
    member_col: str,
) -> DataFrame:
    """Return the requests that :func:`draw_requested_samples` would reject, without indexing the members."""
    require_columns(requests_df, [request_col, *by, "confidence", "margin"])
    nonempty_groups_df = (
        _get_eligible_members(members_df, by, member_col)
        .select(*columns(by))
        .distinct()
        .withColumn("population", lit(1))
    )
    joined_df = null_safe_join(
        requests_df.select(*columns([request_col, *by]), "confidence", "margin"),
        nonempty_groups_df,
        by,
        "left",
    )
    status_df = _with_status_and_sample_size(
        joined_df, when(col("population").isNull(), "no_members")
    )
    return status_df.filter(col("status") != STATUS_OK).select(
        column(request_col), col("status").alias("reason")
    )


def _get_eligible_members(
    members_df: DataFrame, by: Sequence[str], member_col: str
) -> DataFrame:
    require_columns(members_df, [*by, member_col])
    eligible_df = members_df.select(*columns([*by, member_col]))
    for name in eligible_df.columns:
        eligible_df = eligible_df.filter(column(name).isNotNull())
    return eligible_df


def _with_status_and_sample_size(
    requests_df: DataFrame, population_error: Column
) -> DataFrame:
    confidence = coalesce("confidence", lit(DEFAULT_CONFIDENCE))
    margin = coalesce(col("margin").cast("double"), lit(DEFAULT_MARGIN))
    status = coalesce(
        precision_error_code(confidence, margin), population_error, lit(STATUS_OK)
    )
    size = sample_size(col("population"), confidence, margin)
    return requests_df.withColumn("status", status).withColumn(
        "sample_size", when(col("status") == STATUS_OK, size)
    )


def _explode_draws(requests_df: DataFrame, request_id: Column) -> DataFrame:
    """Explode each request into ``sample_size`` rows with a zero-based ``_draw`` index."""
    chunk_start = col("_first_draw")
    last_draw = col("sample_size") - 1
    chunks_df = requests_df.withColumn(
        "_first_draw", explode(sequence(lit(0), last_draw, lit(DRAWS_PER_PIECE)))
    )
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the explode.
    n_partitions = requests_df.sparkSession.sparkContext.defaultParallelism
    draw_indices = sequence(
        chunk_start, least(chunk_start + DRAWS_PER_PIECE - 1, last_draw)
    )
    return chunks_df.repartition(n_partitions, request_id, chunk_start).withColumn(
        "_draw", explode(draw_indices)
    )


def _sampled_member_index(request_id: Column, seed: int) -> Column:
    """Return the one-based member index selected by a draw.

    The index range is split into ``sample_size`` intervals of nearly equal length, starting at a random
    offset and wrapping around. Each draw picks a random index in its own interval, so draws never
    collide. Because members are indexed in random order, the result is a simple random sample.
    """
    draw = col("_draw")
    population = col("population")
    interval_size = expr("population DIV sample_size")
    remainder = population % col("sample_size")
    start = (
        ticket(seed, request_id) % population
        + draw * interval_size
        + least(draw, remainder)
    )
    offset = ticket(seed, request_id, draw) % (
        interval_size + (draw < remainder).cast("int")
    )
    return (start + offset) % population + 1
