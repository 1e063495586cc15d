"""Sequence packing of tokenised documents, with little padding and no unnecessary splits.

Documents are split only if they exceed the sequence length. Spark computes a histogram of piece lengths, a packing
plan is built from that histogram, and each piece is joined to its placement by its rank among pieces of the same
length. This packs the whole corpus globally while each task processes only its own partition of the pieces.
"""

from collections.abc import Iterator, Sequence
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from isotherm.llm.offsets import compute_bucket_totals, with_offsets
from isotherm.llm.packing_plan import Placement, plan_packing
from isotherm.llm.per_text import to_valid_utf8
from isotherm.llm.tokenizer_files import TOKEN_ID_DTYPE, make_encoder
from isotherm.scratch import checkpoint, checkpoint_as_parquet

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
PLACEMENT_SCHEMA = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
TOKENS_PER_BATCH = 2**20
GROUPS, SMALL_SHARES = 256, (1 / 3, 1 / 4)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id`` and split the result into pieces of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's first piece may be shorter than the capacity.

    A null or empty text yields one piece containing only the end id. Every row counts as a document, even with a
    null or duplicate id. Pieces inherit the ``passthrough_cols``, and other columns are ignored. The tokenizer file
    is read on the driver and broadcast to the executors.
    """
    schema = pa.schema(
        [*PIECE_SCHEMA, *to_arrow_schema(docs.select(*passthrough_cols).schema)]
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    end_bytes = end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
    itemsize = TOKEN_ID_DTYPE.itemsize

    def generate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = make_encoder(tokenizer_broadcast.value)
        for batch in batches:
            for text, doc_id, *passthrough in zip(
                batch["text"],
                *(batch[name].to_pylist() for name in ("doc_id", *passthrough_cols)),
            ):
                token_bytes = encode(text.as_py()).tobytes() + end_bytes
                num_tokens = len(token_bytes) // itemsize
                boundaries = [
                    0,
                    *range((num_tokens - 1) % capacity + 1, num_tokens + 1, capacity),
                ]
                for piece_index, (start, stop) in enumerate(
                    zip(boundaries, boundaries[1:])
                ):
                    yield doc_id, piece_index, start, stop - start, token_bytes[
                        start * itemsize : stop * itemsize
                    ], *passthrough

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_pieces(batches)
        while chunk := list(islice(rows, max(TOKENS_PER_BATCH // capacity, 1))):
            yield _to_record_batch(chunk, schema)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        to_valid_utf8(col("text")).alias("text"),
        *passthrough_cols,
    )
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(schema))


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    groups: int = GROUPS,
    small_shares: Sequence[float] = SMALL_SHARES,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``. Pieces are packed contiguously.

    Large lengths are rounded to at most ``groups`` distinct sizes. Each capacity fraction in ``small_shares`` is
    tried as the threshold between small and large pieces, and the plan with the fewest sequences is used.

    Every row is placed, including duplicates; a length that is null or outside 1 to ``capacity`` raises an error.
    Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, so the result is deterministic. Other
    columns are passed through unless their names collide with an output column.
    """
    sort_key = xxhash64("doc_id", "piece")
    packed = _assign_placements(
        pieces.drop("sequence_id", "offset"), sort_key, capacity, groups, small_shares
    )
    return packed.select("row.*", "sequence_id", "offset")


def pack_pieces_in_order(
    pieces: DataFrame,
    capacity: int,
    *,
    groups: int = GROUPS,
    small_shares: Sequence[float] = SMALL_SHARES,
) -> DataFrame:
    """Pack pieces by their training ``position``, using the same number of sequences as :func:`pack_pieces`.

    Positions should be uniformly distributed from 0 to 1; null is treated as 1. Each sequence gets a pseudo-random
    ``sequence_position`` in that range, and the slots and pieces of each length are matched in position order.
    Reading sequences by position then approximates the curriculum, more closely when more pieces share a length.
    """
    clamped_position = greatest(least("position", lit(1.0)), lit(0.0))
    sort_key = (
        ((clamped_position - 0.5) * 2.0**64)
        .cast("long")
        .bitwiseXOR(shiftrightunsigned(xxhash64("doc_id", "piece"), 44))
    )
    packed = _assign_placements(
        pieces.drop("sequence_id", "offset", "sequence_position"),
        sort_key,
        capacity,
        groups,
        small_shares,
    )
    packed = checkpoint_as_parquet(packed, "placed-pieces")

    sequence_hash = xxhash64("sequence_id")
    slots = packed.select("group", "sequence_id", "offset").withColumns(
        {"draw": sequence_hash.bitwiseXOR(col("offset")), "amount": lit(1)}
    )
    return (
        packed.select("row", "group", "before")
        .join(with_offsets(slots, compute_bucket_totals(slots)), ["group", "before"])
        .select(
            "row.*",
            "sequence_id",
            "offset",
            (sequence_hash / 2.0**64 + 0.5).alias("sequence_position"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        F.sum("length").alias("length"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def sequences_used(plan: Sequence[Placement]) -> int:
    ends = (
        entry.first_sequence + (entry.end_rank - entry.first_rank) // entry.per_sequence
        for entry in plan
    )
    return max(ends, default=0)


def _assign_placements(
    pieces: DataFrame,
    sort_key: Column,
    capacity: int,
    groups: int,
    small_shares: Sequence[float],
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``.

    Also returns the original ``row``, its length (``group``) and its rank by ``sort_key`` in that group (``before``).
    """
    keyed_pieces = checkpoint_as_parquet(pieces, "pieces").select(
        struct("*").alias("row"),
        coalesce("length", lit(0)).cast("long").alias("group"),
        sort_key.alias("draw"),
        lit(1).alias("amount"),
    )
    bucket_totals = checkpoint(compute_bucket_totals(keyed_pieces))
    histogram = dict(bucket_totals.groupBy("group").sum("stretch_amount").collect())
    plan = min(
        (plan_packing(histogram, capacity, groups, share) for share in small_shares),
        key=sequences_used,
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.Table.from_batches([_to_record_batch(plan, PLACEMENT_SCHEMA)])
    )

    slot_index = col("before") - col("first_rank")
    join_condition = (
        (col("group") == col("length"))
        & (slot_index >= 0)
        & (col("before") < col("end_rank"))
    )
    return (
        with_offsets(keyed_pieces, bucket_totals)
        .join(broadcast(placements), join_condition)
        .select(
            "row",
            "group",
            "before",
            (
                col("first_sequence")
                + call_function("div", slot_index, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset") + slot_index % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
