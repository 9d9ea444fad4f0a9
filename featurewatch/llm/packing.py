"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

The whole corpus is treated as a single bin-packing problem. Spark builds a histogram of piece lengths, the packing
is planned on that histogram, and each piece is assigned a position from its rank among pieces of the same length.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from featurewatch.functions.columns import column, columns, columns_except, constant
from featurewatch.llm.bpe import ID_BYTES, BytePairCodec, count_ids
from featurewatch.llm.frames import with_join_hint, materialize
from featurewatch.llm.packing_plan import Slot, plan_packing
from featurewatch.sources.tables import create_small_table

CAPACITY = 1024
MIN_SHARD_PIECES = 128


def chunk_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    eos_token_id: int,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize, append EOS and split into rows of ``id_col``, ``piece``, ``start``, ``length`` and packed ``ids``.

    Every piece after a document's first has ``capacity`` tokens. A null or empty text yields one piece containing
    only ``eos_token_id``. Every input row is treated as a document, including duplicates and rows with a null id.
    """
    ids = concat(
        codec.encode(column(text_col)), lit(eos_token_id.to_bytes(ID_BYTES, "little"))
    )
    tokenized = docs.select(column(id_col).alias("id"), ids.alias("ids")).withColumn(
        "last", count_ids(col("ids")) - 1
    )
    last, piece = col("last"), col("piece")
    end = last % capacity + 1 + piece * capacity
    start = greatest(end - capacity, lit(0))
    return tokenized.withColumn(
        "piece", explode(sequence(lit(0), floor(last / capacity)))
    ).select(
        col("id").alias(id_col),
        piece.cast("int"),
        start.alias("start"),
        (end - start).alias("length"),
        substring(
            "ids",
            (start * ID_BYTES + 1).cast("int"),
            ((end - start) * ID_BYTES).cast("int"),
        ).alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``; see :func:`plan_packing` for the algorithm.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Other columns are passed through, so
    drop the token ids first if only the layout is needed. Duplicate rows each get a position, and ties are broken
    by row hash. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    payload = struct(*columns(columns_except(pieces, ["sequence_id", "offset"])))
    df = materialize(
        pieces.select(
            coalesce("length", lit(0)).cast("long").alias("length"),
            payload.alias("row"),
        )
    )
    # At most `capacity` distinct lengths are valid, so collecting one more is enough to detect an invalid one.
    histogram = dict(df.groupBy("length").count().limit(capacity + 1).collect())
    schema = ", ".join(f"{name} long" for name in Slot._fields)
    slots = create_small_table(
        pieces.sparkSession, plan_packing(histogram, capacity), schema
    )

    joined = _rank_within_length(df, histogram).join(broadcast(slots), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence: ``sequence_id``, packed ``ids``, and ``pieces`` metadata for attention masking."""
    piece = struct("offset", "length", column(id_col), "piece")
    sorted_pieces = array_sort(collect_list(struct(piece.alias("piece"), "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("content"))
        .select(
            "sequence_id",
            aggregate("content.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("content.piece").alias("pieces"),
        )
    )


def _rank_within_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign each row a zero-based rank among rows of the same length.

    The n rows of each length are ranked in sqrt(n) shards, which keeps both shard size and shard count small.
    """
    counts = [
        histogram.get(length, 1) for length in range(max(histogram, default=0) + 1)
    ]
    shard_counts = [
        math.ceil(count / max(math.isqrt(count), MIN_SHARD_PIECES)) for count in counts
    ]
    n_shards = get(constant(shard_counts, "array<long>"), col("length").cast("int"))
    sharded = df.withColumn("draw", xxhash64("row")).withColumn(
        "shard", pmod("draw", n_shards)
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = materialize(
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", preceding_count.alias("earlier"))
    )
    rank_in_shard = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("draw", "row"))
        - 1
    )
    ranked = sharded.withColumn("place", rank_in_shard).join(
        with_join_hint(shard_offsets, 24), ["length", "shard"]
    )
    return ranked.select("length", "row", (col("earlier") + col("place")).alias("rank"))
