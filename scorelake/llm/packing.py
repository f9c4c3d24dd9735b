"""Best-fit packing of documents into training sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable in best-fit decreasing, so it can run on counts (Krell et al., 2021). The
plan's size depends only on the sequence length, and it uses as few sequences as best-fit over the whole corpus would.
Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from scorelake.llm.columns import carried, unpack_carried_columns
from scorelake.llm.tokens import TOKEN_ID_DTYPE
from scorelake.operators.ordered import split_into_blocks
from scorelake.sources.scratch import save

SEQUENCE_TOKENS = 4096


class Slots(NamedTuple):
    """Slots allocated to pieces of one length with ranks from ``first_rank`` up to, but excluding, ``end_rank``.

    Consecutive sequences each receive ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a packing plan by running best-fit decreasing on a histogram of piece lengths.

    Sequences with the same layout are tracked as one range of ids. Each length adds at most two ranges, so neither
    the running time nor the plan size depends on the counts.
    """
    plan: list[Slots] = []
    # (remaining capacity, first sequence, number of sequences), sorted by ascending remaining capacity.
    open_ranges: list[tuple[int, int, int]] = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            remaining, first_sequence, n_available = open_ranges.pop(
                bisect_left(open_ranges, (length,))
            )
            # A sequence remains the best fit until it cannot hold another piece of this length.
            per_sequence = min(remaining // length, count - rank)
            n_used = min(n_available, (count - rank) // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - remaining,
                )
            )
            rank += n_used * per_sequence
            insort(
                open_ranges, (remaining - per_sequence * length, first_sequence, n_used)
            )
            if n_used < n_available:
                insort(
                    open_ranges,
                    (remaining, first_sequence + n_used, n_available - n_used),
                )
    return plan


def cut_pieces(encoded: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Split each document's ``ids`` into pieces of ``capacity`` tokens. The last piece may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    Documents with null or empty ids produce no rows.
    """
    piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize
    indices_sql = f"sequence(0, int((length(ids) - 1) DIV {piece_bytes}))"
    pieces_sql = f"transform({indices_sql}, n -> substring(ids, n * {piece_bytes} + 1, {piece_bytes}))"
    exploded = encoded.selectExpr(
        "doc_id", f"posexplode(IF(length(ids) > 0, {pieces_sql}, NULL)) AS (piece, ids)"
    )
    return exploded.selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are assigned slots in order of ``doc_id`` (nulls first) and ``piece``; duplicate rows each
    get their own slot. To avoid skew, frequent lengths are ranked in ranges across many tasks. Raises ``ValueError``
    if a length is null or outside 1 to ``capacity``.
    """
    with_row_id = pieces.select(
        carried(pieces),
        "doc_id",
        "piece",
        "length",
        monotonically_increasing_id().alias("row"),
    )
    stored = save(
        with_row_id,
        as_table=True,
        misfits=f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})",
    )
    if stored.measures["misfits"]:
        raise ValueError(
            f"{stored.measures['misfits']} pieces are not 1 to {capacity} tokens long"
        )

    histogram = dict(stored.rows.groupBy("length").count().collect())
    plan_schema = pa.schema(dict.fromkeys(Slots._fields, pa.int64()))
    plan_table = pa.Table.from_pylist(
        [slots._asdict() for slots in plan_slots(histogram, capacity)], plan_schema
    )
    plan = broadcast(pieces.sparkSession.createDataFrame(plan_table))

    by_length = split_into_blocks(
        stored.rows.drop("carried"),
        stored.count,
        ["length"],
        ["doc_id", "piece", "row"],
    )
    ranked = by_length.with_position("rank", after=-1).rows
    assignments = (
        ranked.join(plan, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    placed_pieces = stored.rows.select("carried", "row").join(
        save(assignments).lookup(), "row"
    )
    return unpack_carried_columns(
        placed_pieces, sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
