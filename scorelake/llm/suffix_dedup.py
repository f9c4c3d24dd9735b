"""Exact substring deduplication of a corpus using sharded suffix arrays (based on Lee et al., 2022).

A *window* is a fixed-length sequence of bytes or words (see ``windows``). It is repeated if its suffix shares a prefix
of at least that length with an adjacent suffix in the suffix array. Sharding always co-locates identical windows:

1. Each window gets a content-defined anchor (see ``anchors``). A window with a unique anchor cannot be repeated, so it
   is filtered out before sharding.
2. Windows are sharded by *bucket* (the ``home`` column), the block of text where their anchor first occurs. Copies of
   a passage are therefore shuffled as long *segments*, and identical segments are collapsed into one row with a count.
3. Each shard's suffixes are sorted by external induced sorting (see ``suffix_sort``), which handles any shard size.
4. A passage with many different contexts or variants puts many distinct segments in one bucket. The segments of such
   *skewed* buckets are instead processed recursively as a separate corpus, with longer anchors and smaller blocks to
   redistribute them. In the base case an anchor is a whole window, and a bucket holds only its own block's windows.

Anchors are used only for partitioning. Window equality is always determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scorelake.llm.columns import carried, unpack_carried_columns, text_or_empty
from scorelake.llm.spill_queue import SpillArea, SpillQueue
from scorelake.llm.strings import (
    GROUP_BYTES,
    flatten_binary,
    group_bounds,
    find_true_runs,
    split_at_white_space,
)
from scorelake.llm.windows import ByteWindows, Windows, WordWindows
from scorelake.llm.workers import lean_worker, configure_workers
from scorelake.operators.joins import skew_safe_join
from scorelake.sources.folders import HadoopPath
from scorelake.sources.scratch import MaterializedFrame, save, get_checkpoint_dir

WINDOW_BYTES = 400
# A match of over 50 words is also unlikely to be coincidental, and is usually shorter than WINDOW_BYTES.
WINDOW_WORDS = 51

# Slack is window length minus anchor length. For skewed buckets, slack and block size shrink by this factor.
_REFINEMENT_FACTOR = 12
# Word windows measure blocks in words. This conversion keeps their size in bytes roughly the same.
_BYTES_PER_WORD = 6
# Rows with the same key have the same repeated ranges.
_TEXT_KEY = ["id", "text_hash"]
# A segment is keyed by 128 bits of its SHA-256 digest.
_SEGMENT_KEY = ["stretch_id", "stretch_hash"]
# Cap on the number of sort tasks. Beyond it, each task processes more data.
_MAX_TASKS = 100_000
_RUNS_SCHEMA = (
    "id long, text_hash long, start int, end int, anchor long, recurs boolean"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. These do not affect the result."""

    # Size of the text block that defines a bucket, and the maximum number of windows per segment.
    home_bytes: int = 8192
    # A bucket is skewed if the total size of its distinct segments exceeds this threshold.
    crowded_bytes: int = 1 << 20
    # Average number of bytes per shard and per task.
    shard_bytes: int = 1 << 19
    task_bytes: int = 2 << 20
    # Memory budget per priority queue, and the number of rows processed at a time.
    queue_bytes: int = 48 << 20
    page_rows: int = 1 << 16


def _select_keyed_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    data = text_or_empty().cast("binary")
    text_id = coalesce(col("doc_id").cast("long"), xxhash64(lit(1), data))
    return documents.select(
        text_id.alias("id"),
        xxhash64(data).alias("text_hash"),
        data.alias("data"),
        *extra_columns,
    )


def _find_runs(
    batches: Iterable[pa.RecordBatch], windows: Windows, slack: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in group_bounds(flatten_binary(batch["data"])[1], GROUP_BYTES):
            runs = windows.runs(batch["data"][start:end], slack)._asdict()
            texts = batch.drop_columns("data").take(start + runs.pop("text"))
            runs["recurs"] |= texts["copies"].to_numpy() > 1
            yield pa.record_batch({name: texts[name] for name in _TEXT_KEY} | runs)


def _assign_runs_to_buckets(
    texts: DataFrame, windows: Windows, slack: int, block_size: int
) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once, with each run's bucket in ``home``."""
    find_runs = partial(_find_runs, windows=windows, slack=slack)
    runs = save(texts.mapInArrow(find_runs, _RUNS_SCHEMA), as_table=True).rows
    # Pack the text key and block index into one integer so that the minimum can use a hash aggregate.
    block_id = f"shiftleft(xxhash64(id, text_hash), 20) | start DIV {block_size}"
    anchors = runs.groupBy("anchor").agg(
        expr("sum(IF(recurs, 2, 1)) AS count"), expr(f"min({block_id}) AS home")
    )
    repeated_anchors = save(anchors.filter("count > 1"))
    return skew_safe_join(
        runs, repeated_anchors, ["anchor"], sizes=repeated_anchors.rows
    )


def _merged(ranges: DataFrame, *group_columns: str) -> MaterializedFrame:
    """Merge overlapping or adjacent ranges within ``group_columns``, returning a sorted ``ranges`` array per text."""
    window_spec = Window.partitionBy(*_TEXT_KEY, *group_columns).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        ranges.select(*_TEXT_KEY, *group_columns, "start", "end")
        .distinct()
        .repartition(*_TEXT_KEY)
        .withColumn("opens", coalesce(col("start") > previous_max_end, lit(True)))
        .withColumn(
            "opening", F.max(when(col("opens"), col("start"))).over(window_spec)
        )
        .groupBy(*_TEXT_KEY, *group_columns, col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
    )
    sorted_ranges = sort_array(collect_list(struct("start", "end", *group_columns)))
    return save(merged.groupBy(*_TEXT_KEY).agg(sorted_ranges.alias("ranges")))


def _extract_segments(
    texts: DataFrame, runs: DataFrame, windows: Windows, max_windows: int
) -> DataFrame:
    """Split runs into keyed segments of up to ``max_windows`` windows, with ``start``, ``size`` and ``home``."""
    data_expr = windows.stretch(
        "at", f"least({max_windows}, run.end - at) + {windows.length - 1}"
    )
    struct_expr = f"named_struct('start', at, 'home', run.home, 'data', {data_expr})"
    segments_expr = f"transform(ranges, run -> transform(sequence(run.start, run.end - 1, {max_windows}), at -> {struct_expr}))"
    key_exprs = [
        f"bigint(conv(substr(digest, {pos}, 16), 16, -10)) AS {name}"
        for pos, name in zip((1, 17), _SEGMENT_KEY)
    ]
    return (
        texts.join(_merged(runs, "home").lookup(), _TEXT_KEY)
        .withColumn("units", windows.units(col("data")))
        .selectExpr(*_TEXT_KEY, "copies", f"inline(flatten({segments_expr}))")
        .withColumn("digest", sha2("data", 256))
        .selectExpr("* EXCEPT (digest)", "length(data) AS size", *key_exprs)
    )


def _find_repeats_in_shard(
    batches: Iterable[pa.RecordBatch], windows: Windows, spill_area: SpillArea
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of each segment that are covered by repeated windows."""
    segment_queue = SpillQueue(spill_area)
    match_queue = SpillQueue(spill_area)
    batch_offsets = [0]

    def get_suffix_offsets(segments: pa.Array) -> np.ndarray:
        """Return the n + 1 offsets that group suffixes by segment. Each segment ends with an empty suffix."""
        return windows.offsets(segments) + np.arange(len(segments) + 1)

    def iter_segment_data() -> Iterator[pa.Array]:
        for batch in batches:
            segment_queue.push(batch, len(batch_offsets) - 1)
            batch_offsets.append(
                batch_offsets[-1] + get_suffix_offsets(batch["data"])[-1]
            )
            yield batch["data"]

    previous_position = 0
    for positions, lcp in windows.suffixes(iter_segment_data(), spill_area):
        match_lengths = np.maximum(np.append(lcp, 0), np.append(0, lcp)).astype(
            np.int32
        )
        is_repeated = match_lengths >= windows.length
        matches = {
            "position": np.append(previous_position, positions)[is_repeated],
            "shared": match_lengths[is_repeated],
        }
        match_queue.push(
            pa.record_batch(matches),
            np.searchsorted(batch_offsets, matches["position"], side="right") - 1,
        )
        previous_position = positions[-1]

    for batch_index, segments in segment_queue.drain():
        offsets = get_suffix_offsets(segments["data"])
        match_lengths = np.zeros(offsets[-1], np.int32)
        while batch_index in match_queue:
            page = match_queue.pop(batch_index)
            np.maximum.at(
                match_lengths,
                page["position"].to_numpy() - batch_offsets[batch_index],
                page["shared"].to_numpy(),
            )
        # If a segment has multiple copies, each of its suffixes is repeated in full.
        for row in np.flatnonzero(segments["copies"].to_numpy() > 1):
            match_lengths[offsets[row] : offsets[row + 1]] = np.arange(
                offsets[row + 1] - offsets[row]
            )[::-1]
        starts, ends = find_true_runs(match_lengths >= windows.length, offsets)
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        starts, ends = (
            (bound - offsets[row_indices]).astype(np.int32)
            for bound in (starts, ends + windows.length - 1)
        )
        key_columns = {name: segments[name].take(row_indices) for name in _SEGMENT_KEY}
        yield pa.record_batch(key_columns | {"first": starts, "stop": ends})


def _sort_shards(
    batches: Iterable[pa.RecordBatch],
    windows: Windows,
    sharding: ShardingConfig,
    spill_location: str,
) -> Iterator[pa.RecordBatch]:
    def iter_pages() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split_flags = np.diff(batch["shard"].to_numpy()) | np.diff(
                flatten_binary(batch["data"])[1][:-1] // GROUP_BYTES
            )
            yield from (
                batch[start:end]
                for start, end in pairwise(
                    [0, *np.flatnonzero(split_flags) + 1, batch.num_rows]
                )
            )

    with lean_worker():
        for _, shard in groupby(
            iter_pages(), key=lambda page: page["shard"][0].as_py()
        ):
            with SpillArea(
                spill_location, sharding.queue_bytes, sharding.page_rows
            ) as spill_area:
                yield from _find_repeats_in_shard(shard, windows, spill_area)


def _find_repeats_by_sorting(
    segments: DataFrame, total_bytes: int, windows: Windows, sharding: ShardingConfig
) -> DataFrame:
    """Find the repeated ``[first, stop)`` ranges in distinct segments with a combined size of up to ``total_bytes``."""
    spark = segments.sparkSession
    spill_location = str(HadoopPath(spark, get_checkpoint_dir(spark)))
    sort_shards = partial(
        _sort_shards, windows=windows, sharding=sharding, spill_location=spill_location
    )
    num_partitions = min(
        max(total_bytes // sharding.task_bytes, spark.sparkContext.defaultParallelism),
        _MAX_TASKS,
    )
    return (
        segments.withColumn(
            "shard",
            pmod(xxhash64("home"), lit(total_bytes // sharding.shard_bytes + 1)),
        )
        .repartition(num_partitions, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            sort_shards, "stretch_id long, stretch_hash long, first int, stop int"
        )
    )


def _find_repeated_ranges(
    texts: DataFrame, windows: Windows, slack: int, sharding: ShardingConfig
) -> MaterializedFrame:
    """Find the maximal repeated ``ranges`` of each text that has any. Requires ``data`` and ``copies`` columns."""
    runs = _assign_runs_to_buckets(texts, windows, slack, sharding.home_bytes)
    segments = save(
        _extract_segments(texts, runs, windows, sharding.home_bytes), as_table=True
    ).rows
    bucket_sizes = (
        segments.select("home", *_SEGMENT_KEY, "size")
        .distinct()
        .groupBy("home")
        .agg(F.sum("size").alias("size"))
    )
    is_skewed = f"size > {sharding.crowded_bytes}" if slack else "false"
    buckets = save(
        bucket_sizes,
        crowded=f"count_if({is_skewed})",
        other_bytes=f"sum(IF({is_skewed}, 0, size))",
    )

    def get_distinct_segments(join_type: str) -> DataFrame:
        segment_counts = segments.groupBy("home", *_SEGMENT_KEY, "data").agg(
            F.sum("copies").alias("copies")
        )
        return skew_safe_join(
            segment_counts, save(buckets.rows.filter(is_skewed)), ["home"], join_type
        )

    repeats = _find_repeats_by_sorting(
        get_distinct_segments("left_anti"),
        buckets.measures["other_bytes"] or 0,
        windows,
        sharding,
    )
    if buckets.measures["crowded"]:
        skewed_segments = save(
            get_distinct_segments("left_semi")
            .drop("home")
            .toDF(*_TEXT_KEY, "data", "copies"),
            as_table=True,
        ).rows
        refined_sharding = replace(
            sharding,
            home_bytes=max(sharding.home_bytes // _REFINEMENT_FACTOR, windows.length),
        )
        ranges = _find_repeated_ranges(
            skewed_segments, windows, slack // _REFINEMENT_FACTOR, refined_sharding
        )
        repeats = repeats.union(ranges.rows.select(*_TEXT_KEY, inline("ranges")))
    occurrences = skew_safe_join(segments.drop("data"), save(repeats), _SEGMENT_KEY)
    return _merged(
        occurrences.selectExpr(
            *_TEXT_KEY, "start + first AS start", "start + stop AS end"
        )
    )


def _locate_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each text's ``ranges`` from word offsets to byte offsets, with one output row per range."""
    for batch in batches:
        for start, end in group_bounds(flatten_binary(batch["data"])[1], GROUP_BYTES):
            texts = batch[start:end]
            words = split_at_white_space(texts["data"])
            ranges = texts["ranges"].flatten()
            row_indices = texts["ranges"].value_parent_indices().to_numpy()
            word_offsets = words.by_text[row_indices]
            byte_offsets = flatten_binary(texts["data"])[1][row_indices]
            starts = (
                words.starts[word_offsets + ranges.field("start").to_numpy()]
                - byte_offsets
            )
            ends = (
                words.ends[word_offsets + ranges.field("end").to_numpy() - 1]
                - byte_offsets
            )
            key_columns = {name: texts[name].take(row_indices) for name in _TEXT_KEY}
            yield pa.record_batch(
                key_columns
                | {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
            )


def _find_repeated_word_ranges(
    texts: DataFrame, window_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Return one row per ``[start, end)`` byte range covered by repeated word windows."""
    word_sharding = replace(
        sharding, home_bytes=max(sharding.home_bytes // _BYTES_PER_WORD, 1)
    )
    ranges = _find_repeated_ranges(
        texts, WordWindows(window_words), 2 * window_words // 3, word_sharding
    )
    with_ranges = texts.join(ranges.lookup(), _TEXT_KEY)
    return with_ranges.mapInArrow(
        _locate_words, "id long, text_hash long, start int, end int"
    )


def _join_ranges(
    texts: DataFrame, ranges: MaterializedFrame, column_name: str
) -> DataFrame:
    """Left-join each text's ranges as ``column_name``, defaulting to an empty array."""
    joined = texts.join(
        ranges.lookup().withColumnRenamed("ranges", column_name), _TEXT_KEY, "left"
    )
    return joined.withColumn(
        column_name,
        coalesce(column_name, array().cast(joined.schema[column_name].dataType)),
    )


def _with_repeated_ranges(
    documents: DataFrame,
    window_bytes: int,
    window_words: int | None,
    sharding: ShardingConfig,
) -> DataFrame:
    configure_workers(documents.sparkSession)
    texts = _select_keyed_texts(documents, lit(1).alias("copies"))
    ranges = _find_repeated_ranges(
        texts, ByteWindows(window_bytes), window_bytes // 2, sharding
    )
    if window_words:
        byte_window_ranges = ranges.rows.select(*_TEXT_KEY, inline("ranges"))
        ranges = _merged(
            byte_window_ranges.union(
                _find_repeated_word_ranges(texts, window_words, sharding)
            )
        )
    return _join_ranges(
        _select_keyed_texts(documents, carried(documents)), ranges, "ranges"
    )


def _bytes_outside_ranges(
    start_template: str = "{}", end_template: str = "{}"
) -> Column:
    """Concatenate the bytes of ``data`` outside ``ranges``. The SQL templates can adjust each range's start and end."""
    starts = (
        f"array_prepend(transform(ranges, cut -> {end_template.format('cut.end')}), 0)"
    )
    ends = f"array_append(transform(ranges, cut -> {start_template.format('cut.start')}), length(data))"
    parts = f"zip_with({starts}, {ends}, (first, stop) -> string(substring(data, first + 1, stop - first)))"
    return expr(f"array_join({parts}, '')")


def find_repeats(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
    window_words: int | None = None,
) -> DataFrame:
    """Add ``spans`` (each text's maximal repeated UTF-8 byte ranges) and ``remaining`` (the bytes outside them).

    A byte is repeated if a window covering it also occurs at another position in any text, including overlapping
    positions in the same text. Every occurrence is flagged, including the first, and windows never cross text
    boundaries. Ranges have a zero-based ``start`` and an exclusive ``end``. Null texts, empty texts and texts shorter
    than a window have no spans. Duplicate rows count as repeats of each other regardless of their IDs.

    If ``window_words`` is set, a second pass also matches sequences of that many whole words, regardless of their byte
    length or the whitespace between them. Its spans cover the matched words and the whitespace between any two adjacent
    matched words. Both passes run independently on the original input.
    """
    with_ranges = _with_repeated_ranges(documents, window_bytes, window_words, sharding)
    return unpack_carried_columns(
        with_ranges,
        spans=col("ranges"),
        remaining=_bytes_outside_ranges().cast("binary"),
    )


def report_repeats(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Like ``find_repeats``, but report byte-window and word-window matches separately.

    ``spans`` and ``remaining`` are based on byte windows only. ``word_spans`` holds the maximal byte ranges covered by
    repeated word windows, which may overlap ``spans``.
    """
    with_ranges = _with_repeated_ranges(documents, window_bytes, None, sharding)
    word_window_ranges = _merged(
        _find_repeated_word_ranges(
            _select_keyed_texts(documents, lit(1).alias("copies")),
            window_words,
            sharding,
        )
    )
    with_word_spans = _join_ranges(with_ranges, word_window_ranges, "word_spans")
    return unpack_carried_columns(
        with_word_spans,
        spans=col("ranges"),
        remaining=_bytes_outside_ranges().cast("binary"),
        word_spans=col("word_spans"),
    )


def remove_repeats(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
    window_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, and drop rows that become empty as a result.

    Partially covered characters are removed entirely to keep the text valid UTF-8. Rows without spans are unchanged.
    """

    def build_char_boundary_template(sign: str) -> str:
        is_boundary = (
            f"substring(data, {{0}} {sign} step + 1, 1) NOT BETWEEN X'80' AND X'BF'"
        )
        return f"{{0}} {sign} coalesce(array_min(filter(sequence(0, 3), step -> {is_boundary})), 0)"

    with_ranges = _with_repeated_ranges(documents, window_bytes, window_words, sharding)
    deduplicated = with_ranges.withColumn(
        "rest",
        _bytes_outside_ranges(
            build_char_boundary_template("-"), build_char_boundary_template("+")
        ),
    )
    is_unchanged = size("ranges") == 0
    text = when(is_unchanged, col("carried.text")).otherwise(col("rest"))
    retained = deduplicated.filter(is_unchanged | (col("rest") != ""))
    return unpack_carried_columns(
        retained.withColumn("carried", col("carried").withField("text", text))
    )
