"""External-memory construction of suffix and longest common prefix (LCP) arrays by recursive induced sorting.

Based on SA-IS (Nong, Zhang and Chan, 2009) and its external variant (Bingmann, Fischer and Osipov, 2013). The text is
split into *phrases* at its local minima, the leftmost S-type (LMS) positions. Each phrase is replaced by its rank, the
reduced text is sorted recursively, and the resulting LMS order induces the order of all other suffixes. Each step
streams pages of rows between disk-backed queues, so memory use depends on the page and queue sizes, not the text size.

A text is a sequence of *chunks*: symbol arrays of complete strings, each terminated by a sentinel symbol of rank 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorelake.llm.induction import (
    BUCKET_BITS,
    MAX_PAGE_ROWS,
    induce_suffixes,
    to_symbols,
)
from scorelake.llm.spill_queue import SpillArea, SpillQueue
from scorelake.llm.strings import (
    Words,
    flatten_binary,
    group_bounds,
    lengths_to_offsets,
    unflatten_binary,
    copy_slices,
    split_at_white_space,
)

# Pages of positions in descending suffix order, each position paired with its LCP with the previous suffix.
SortedSuffixes = Iterator[tuple[np.ndarray, np.ndarray]]

# Big-endian, so that phrases sort correctly as binary strings.
_PHRASE_SYMBOL = np.dtype(">i8")
_SAMPLES_PER_PAGE = 32


def _split_into_phrases(chunk: np.ndarray, chunk_offset: int) -> pa.RecordBatch:
    """Return one row per LMS position and sentinel in a chunk, with the ``phrase`` that starts there.

    A phrase extends through the first increase after the next LMS position. This makes phrases prefix-free, so two
    different phrases are enough to order their suffixes. Sentinels get the empty phrase.
    """
    is_sentinel = chunk >> BUCKET_BITS == 0
    run_starts = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]) | is_sentinel)
    run_symbols = chunk[run_starts]
    is_boundary = is_sentinel[run_starts]
    is_boundary[1:-1] |= (run_symbols[:-2] > run_symbols[1:-1]) & (
        run_symbols[1:-1] < run_symbols[2:]
    )
    boundary_runs = np.flatnonzero(is_boundary)
    phrase_starts = run_starts[boundary_runs]
    run_lengths = (
        run_starts.take(boundary_runs + 1, mode="clip") - phrase_starts
    ) * ~is_sentinel[phrase_starts]
    phrase_ends = np.where(
        is_sentinel[phrase_starts],
        phrase_starts,
        np.roll(phrase_starts + run_lengths + 1, -1),
    )
    return pa.record_batch(
        {
            "symbol": chunk[phrase_starts],
            "position": chunk_offset + phrase_starts,
            "run": run_lengths.astype(np.int32),
            "before": unflatten_binary(chunk, np.append(0, phrase_starts)),
            "left": np.diff(phrase_starts, prepend=0).astype(np.int32),
            "phrase": copy_slices(
                chunk.astype(_PHRASE_SYMBOL), phrase_starts, phrase_ends
            ),
        }
    )


def _dense_ranks(phrases: pa.Array) -> np.ndarray:
    encoded = phrases.dictionary_encode()
    return (
        pc.rank(encoded.dictionary).take(encoded.indices).to_numpy().astype(np.int64)
        - 1
    )


def _assign_range_partitions(phrases: pa.Array, splitters: pa.Array) -> np.ndarray:
    return np.searchsorted(
        *np.split(
            _dense_ranks(pa.concat_arrays([splitters, phrases])), [len(splitters)]
        )
    )


class _PhraseRanker:
    """Ranks phrases across all chunks, using a sample sort of each chunk's distinct phrases."""

    def __init__(self, spill_area: SpillArea) -> None:
        self._area = spill_area
        self._distinct = SpillQueue(spill_area)
        self._entries = SpillQueue(spill_area)
        self._samples: list[pa.Array] = []
        self._lots = np.random.default_rng(0)

    def add(self, chunk_index: int, phrases: pa.Array) -> None:
        encoded = phrases.dictionary_encode()
        counts = np.bincount(encoded.indices.to_numpy())
        columns = {
            "phrase": encoded.dictionary,
            "count": counts,
            "entry": np.arange(len(counts)),
        }
        self._distinct.push(
            pa.record_batch(columns | {"chunk": np.full(len(counts), chunk_index)}),
            chunk_index,
        )
        self._entries.push(pa.record_batch({"entry": encoded.indices}), chunk_index)
        is_sampled = (
            self._lots.random(len(counts)) * self._area.page_rows < _SAMPLES_PER_PAGE
        )
        self._samples.append(encoded.dictionary.filter(is_sampled))

    def _in_ranges(self) -> SpillQueue:
        samples = pa.concat_arrays(self._samples).sort()
        splitters = samples.take(
            np.arange(_SAMPLES_PER_PAGE, len(samples), _SAMPLES_PER_PAGE)
        )
        partitions = SpillQueue(self._area)
        for _, batch in self._distinct.drain():
            partitions.push(
                batch,
                (
                    _assign_range_partitions(batch["phrase"], splitters)
                    if len(splitters)
                    else 0
                ),
            )
        return partitions

    def reduced_text(self) -> Iterator[np.ndarray]:
        """Yield each chunk with every phrase replaced by a single symbol."""
        symbol_queue = SpillQueue(self._area)
        next_rank = 0
        total_count = 0
        for _, batch in self._in_ranges().drain():
            ranks = _dense_ranks(batch["phrase"])
            counts = np.bincount(ranks, batch["count"].to_numpy()).astype(np.int64)
            offsets = total_count + lengths_to_offsets(counts)
            symbols = to_symbols(
                next_rank + np.arange(len(counts)),
                offsets[:-1],
                counts,
                self._area.page_rows,
            )
            symbol_queue.push(
                pa.record_batch({"entry": batch["entry"], "symbol": symbols[ranks]}),
                batch["chunk"].to_numpy(),
            )
            next_rank = next_rank + len(counts)
            total_count = offsets[-1]
        for chunk_index, batch in symbol_queue.drain():
            symbols = np.empty(batch.num_rows, np.int64)
            symbols[batch["entry"].to_numpy()] = batch["symbol"].to_numpy()
            yield symbols[
                self._entries.pop(chunk_index, whole=True)["entry"].to_numpy()
            ]


def _common_prefix_lengths(
    phrases: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    symbols, offsets = flatten_binary(phrases, np.int64)
    lengths = np.diff(offsets)
    max_lcp = np.minimum(lengths[left], lengths[right])
    lcp = np.zeros(len(left), np.int64)
    left = offsets[left]
    right = offsets[right]
    matching = np.flatnonzero(max_lcp)
    depth = 0
    while len(matching):
        matching = matching[
            symbols[left[matching] + depth] == symbols[right[matching] + depth]
        ]
        depth += 1
        lcp[matching] = depth
        matching = matching[depth < max_lcp[matching]]
    return lcp


class _BatchLookup:
    """Looks up phrase rows by global index in a single scan, queueing requests by chunk and responses by page."""

    def __init__(
        self, spill_area: SpillArea, chunk_offsets: np.ndarray, columns: list[str]
    ) -> None:
        self._first_cuts = chunk_offsets
        self._columns = columns
        self._questions = SpillQueue(spill_area)
        self._answers = SpillQueue(spill_area)

    def ask(self, page_index: int, phrase_indices: np.ndarray) -> None:
        chunk_indices = (
            np.searchsorted(self._first_cuts, phrase_indices, side="right") - 1
        )
        columns = np.array(
            [
                phrase_indices - self._first_cuts[chunk_indices],
                np.full(len(phrase_indices), page_index),
                np.arange(len(phrase_indices)),
            ],
            np.int32,
        )
        self._questions.push(
            pa.record_batch(list(columns), ["row", "page", "slot"]), chunk_indices
        )

    def answer_from(self, chunk_index: int, phrase_rows: pa.RecordBatch) -> None:
        while chunk_index in self._questions:
            requests = self._questions.pop(chunk_index)
            responses = (
                phrase_rows.select(self._columns)
                .take(requests["row"])
                .append_column("slot", requests["slot"])
            )
            self._answers.push(responses, requests["page"].to_numpy())

    def answers(self, page_index: int) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the rows fetched for a page, along with the row index for each request."""
        responses = self._answers.pop(page_index, whole=True)
        row_indices = np.empty(responses.num_rows, np.int64)
        row_indices[responses["slot"].to_numpy()] = np.arange(responses.num_rows)
        return responses.drop_columns("slot"), row_indices


def _build_seeds(
    reduced_order: SortedSuffixes,
    phrase_queue: SpillQueue,
    chunk_offsets: np.ndarray,
    spill_area: SpillArea,
) -> Iterator[pa.RecordBatch]:
    """Yield phrase rows in reduced-text suffix order, last page first, converting LCPs from phrases to symbols.

    The LCP of adjacent suffixes is the length of their matching phrases plus the LCP of the first mismatched pair.
    """
    seed_lookup = _BatchLookup(
        spill_area, chunk_offsets, ["symbol", "position", "run", "before", "left"]
    )
    mismatch_lookup = _BatchLookup(spill_area, chunk_offsets, ["position", "phrase"])
    num_pages = previous_index = 0
    for phrase_indices, lcp in reduced_order:
        seed_lookup.ask(num_pages, phrase_indices)
        mismatch_lookup.ask(
            num_pages,
            np.concatenate(
                [
                    phrase_indices + lcp,
                    np.append(previous_index, phrase_indices[:-1]) + lcp,
                ]
            ),
        )
        num_pages = num_pages + 1
        previous_index = phrase_indices[-1]
    for chunk_index, phrase_rows in phrase_queue.drain():
        seed_lookup.answer_from(chunk_index, phrase_rows)
        mismatch_lookup.answer_from(chunk_index, phrase_rows)
    for page_index in reversed(range(num_pages)):
        seeds = pa.RecordBatch.take(*seed_lookup.answers(page_index))
        mismatches, row_indices = mismatch_lookup.answers(page_index)
        current_rows, previous_rows = np.split(row_indices, 2)
        lcp = (
            mismatches["position"].to_numpy()[current_rows]
            - seeds["position"].to_numpy()
        )
        lcp += _common_prefix_lengths(mismatches["phrase"], current_rows, previous_rows)
        yield seeds.append_column("lcp", pa.array(lcp.astype(np.int32)))


def _prune_seeds(seeds: pa.RecordBatch, least_shared: int) -> pa.RecordBatch:
    """Drop the seeds in a page that cannot induce a suffix with an LCP of at least ``least_shared`` symbols.

    An induced suffix's match either ends before its seed's run of equal symbols does, or continues as a match of seeds.
    """
    lcp = seeds["lcp"].to_numpy()
    max_extension = seeds["left"].to_numpy() + seeds["run"].to_numpy()
    # Always keep the last seed, because its successor is on another page.
    retained_indices = np.flatnonzero(
        max_extension + np.maximum(lcp, np.append(lcp[1:], least_shared))
        >= least_shared
    )
    merged_lcp = np.minimum.reduceat(lcp, np.append(0, retained_indices[:-1] + 1))
    return (
        seeds.drop_columns("lcp")
        .take(retained_indices)
        .append_column("lcp", pa.array(merged_lcp))
    )


def _sort_text(
    chunks: Iterable[np.ndarray], spill_area: SpillArea, least_shared: int = 0
) -> SortedSuffixes:
    phrase_queue = SpillQueue(spill_area)
    ranker = _PhraseRanker(spill_area)
    phrase_counts = []
    text_length = 0
    for chunk_index, chunk in enumerate(chunks):
        phrase_rows = _split_into_phrases(chunk, text_length)
        phrase_queue.push(phrase_rows, chunk_index)
        ranker.add(chunk_index, phrase_rows["phrase"])
        phrase_counts.append(phrase_rows.num_rows)
        text_length += len(chunk)
    if text_length > sum(phrase_counts):
        reduced_order = _sort_text(ranker.reduced_text(), spill_area)
        seeds = _build_seeds(
            reduced_order, phrase_queue, lengths_to_offsets(phrase_counts), spill_area
        )
        yield from induce_suffixes(
            (
                (_prune_seeds(page, least_shared) for page in seeds)
                if least_shared
                else seeds
            ),
            spill_area,
        )
        return
    # Base case: each level at least halves every string until only sentinels remain. These are ordered by position.
    for end in range(text_length, 0, -spill_area.page_rows):
        positions = np.arange(max(end - spill_area.page_rows, 0), end)[::-1]
        yield positions, np.zeros(len(positions), np.int32)


def _check_page_rows(spill_area: SpillArea) -> None:
    if spill_area.page_rows > MAX_PAGE_ROWS:
        raise ValueError(f"a page may hold {MAX_PAGE_ROWS} rows at most")


def sorted_suffixes(
    strings: Iterable[pa.Array], spill_area: SpillArea, least_shared: int = 0
) -> SortedSuffixes:
    """Sort the suffixes of arrays of byte strings in descending order. LCPs never extend past the end of a string.

    Positions are global across all strings and count one sentinel per string. Each string must fit in memory.
    Suffixes whose LCP with every other suffix is below ``least_shared`` bytes may be omitted.
    """
    _check_page_rows(spill_area)
    chunk_queue = SpillQueue(spill_area)
    counts = np.zeros(257, np.int64)
    num_chunks = 0
    for array in strings:
        data, offsets = flatten_binary(array)
        ranks = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        counts += np.bincount(ranks, minlength=len(counts))
        offsets += np.arange(len(offsets))
        for start, end in group_bounds(offsets, spill_area.page_rows):
            chunk_queue.push(
                pa.record_batch({"name": ranks[offsets[start] : offsets[end]]}),
                num_chunks,
            )
            num_chunks += 1
    symbols = to_symbols(
        np.arange(len(counts)),
        lengths_to_offsets(counts)[:-1],
        counts,
        spill_area.page_rows,
    )
    return _sort_text(
        (symbols[batch["name"].to_numpy()] for _, batch in chunk_queue.drain()),
        spill_area,
        least_shared,
    )


def sorted_word_suffixes(
    strings: Iterable[pa.Array], spill_area: SpillArea, least_shared: int = 0
) -> SortedSuffixes:
    """Like ``sorted_suffixes``, but each word is one symbol, so positions, LCPs and ``least_shared`` are in words."""
    _check_page_rows(spill_area)
    ranker, num_chunks = _PhraseRanker(spill_area), 0
    for array in strings:
        words, string_ends = split_at_white_space(array), flatten_binary(array)[1][1:]
        # Terminate each string with an empty word as its sentinel. It sorts first, so it gets rank 0.
        starts, ends = (
            np.insert(bound, words.by_text[1:], string_ends)
            for bound in (words.starts, words.ends)
        )
        offsets = words.by_text + np.arange(len(array) + 1)
        tokens = Words(words.data, starts, ends, offsets).values()
        for start, end in group_bounds(offsets, spill_area.page_rows):
            ranker.add(num_chunks, tokens[offsets[start] : offsets[end]])
            num_chunks += 1
    return _sort_text(
        ranker.reduced_text() if num_chunks else (), spill_area, least_shared
    )
