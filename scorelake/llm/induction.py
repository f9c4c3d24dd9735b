"""One pass of induced suffix sorting over a disk-backed priority queue, with longest common prefix (LCP) lengths.

Suffixes are ordered by their first symbol and then by the suffix that follows it. A sweep that visits suffixes in sorted
order can therefore enqueue each predecessor under its own first symbol, and will visit those in sorted order too. The
ascending sweep induces the L-type suffixes (greater than their successor), and the descending sweep the S-type ones.

Each queued suffix is a self-contained tuple, so the text itself is never read:

``symbol``, ``position``
    the suffix's first symbol and start position
``run``
    the run length of that symbol from that position
``before``, ``left``
    the symbols preceding the suffix; the first ``left`` of them are still to be induced, in reverse order
``lcp``
    the length of the prefix shared with the previous tuple

A symbol packs a name, which defines the sort order, in the high bits and a bucket number in the low bits. An odd bucket
holds one symbol and is processed page by page. An even bucket holds several, but fits in one page and is sorted whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scorelake.llm.spill_queue import SpillArea, SpillQueue
from scorelake.llm.strings import flatten_binary, concat_groups, lengths_to_offsets

BUCKET_BITS = 23
MAX_PAGE_ROWS = 1 << 19

_LOW_BITS_MASK = (1 << BUCKET_BITS) - 1
_INFINITE_LCP = np.iinfo(np.int32).max - 1


def to_symbols(
    names: np.ndarray, offsets: np.ndarray, counts: np.ndarray, page_rows: int
) -> np.ndarray:
    """Encode names as symbols. Each name occurs ``counts`` times, after ``offsets`` occurrences of smaller names."""
    first_page = offsets // page_rows
    last_page = (offsets + counts - 1) // page_rows
    return names << BUCKET_BITS | 2 * (first_page + last_page) + (
        first_page != last_page
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable sort order of keys of up to 40 bits, several times faster than a stable ``argsort``."""
    return np.sort(keys << BUCKET_BITS | np.arange(len(keys))) & _LOW_BITS_MASK


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]`` using a sparse table. Empty ranges yield ``_INFINITE_LCP``."""
    levels = np.frexp(np.maximum(ends - starts, 1))[1] - 1
    width = len(values) + 1
    table = np.full((levels.max(initial=0) + 1, width), _INFINITE_LCP, np.int32)
    table[0, :-1] = values
    for level in range(1, len(table)):
        shift = 1 << level - 1
        np.minimum(
            table[level - 1, :-shift],
            table[level - 1, shift:],
            out=table[level, :-shift],
        )
    row_offsets = levels * np.int64(width)
    minima = np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )
    return np.where(starts < ends, minima, _INFINITE_LCP)


class _Suffixes(NamedTuple):
    """Suffixes derived from the tuples of one page. Each starts ``depth`` symbols before its ``root`` tuple."""

    root: np.ndarray
    depth: np.ndarray
    symbol: np.ndarray
    run: np.ndarray
    is_seed: np.ndarray

    def take(self, indices: np.ndarray) -> _Suffixes:
        return _Suffixes(*(column[indices] for column in self))


class _Page:
    """A batch of tuples popped from the queue."""

    def __init__(self, tuples: pa.RecordBatch, direction: int) -> None:
        self._tuples, self._direction = tuples, direction
        symbols, self._offsets = flatten_binary(tuples["before"], np.int64)
        # Pad for 1-based indexing, to match ``left``.
        self._symbols = np.append(0, symbols)

    def __getitem__(self, name: str) -> np.ndarray:
        return self._tuples[name].to_numpy()

    def sorted_roots(self) -> _Suffixes:
        """Return the page's tuples sorted by symbol. Within a symbol they were queued in order, with seeds last."""
        root = _stable_argsort(self._direction * (self["symbol"] >> BUCKET_BITS))
        depth = np.zeros(len(root), np.int32)
        return _Suffixes(
            root, depth, self["symbol"][root], self["run"][root], self["page"][root] < 0
        )

    def _preceding(self, suffixes: _Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of symbols remaining before each suffix, and the immediately preceding symbol, if any."""
        remaining = self["left"][suffixes.root] - suffixes.depth
        return remaining, self._symbols[self._offsets[suffixes.root] + remaining]

    def predecessors(self, suffixes: _Suffixes) -> tuple[np.ndarray, _Suffixes]:
        """Return the indices of this sweep's inducing suffixes and their predecessors. String ends are never induced."""
        remaining, symbol = self._preceding(suffixes)
        delta = self._direction * (symbol - suffixes.symbol)
        parents = np.flatnonzero(
            (remaining > 0) & (delta >= suffixes.is_seed) & (symbol > _LOW_BITS_MASK)
        )
        run = suffixes.run[parents] * (delta[parents] == 0) + 1
        is_seed = np.zeros(len(parents), bool)
        return parents, _Suffixes(
            suffixes.root[parents],
            suffixes.depth[parents] + 1,
            symbol[parents],
            run,
            is_seed,
        )

    def tuples(
        self, suffixes: _Suffixes, **extra_columns: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            "symbol": suffixes.symbol,
            "position": self["position"][suffixes.root] - suffixes.depth,
            "run": suffixes.run,
            "before": self._tuples["before"].take(suffixes.root),
            "left": self["left"][suffixes.root] - suffixes.depth,
        }
        return pa.record_batch(columns | extra_columns)

    def falling_tuples(self, suffixes: _Suffixes, lcp: np.ndarray) -> pa.RecordBatch:
        """Build the descending sweep's seeds. Only those preceded by a smaller symbol induce and need ``before``.

        Copying it for every seed would take memory quadratic in the run length, and periodic text reduces to long runs.
        """
        remaining, symbol = self._preceding(suffixes)
        induces = (remaining > 0) & (symbol < suffixes.symbol)
        columns = {
            "symbol": suffixes.symbol,
            "position": self["position"][suffixes.root] - suffixes.depth,
            "run": suffixes.run,
            "before": concat_groups(
                self._tuples["before"].take(suffixes.root[induces]),
                lengths_to_offsets(induces),
            ),
            "left": remaining * induces,
        }
        return pa.record_batch(columns | {"lcp": lcp})


def _order_chains(keys: np.ndarray, parent: np.ndarray, n_roots: int) -> np.ndarray:
    """Argsort by key. Tied roots keep their order; other ties are broken by parent order, using prefix doubling."""
    order = _stable_argsort(keys)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    unresolved = np.flatnonzero(order >= n_roots)
    keys = keys[order[unresolved]]
    while len(unresolved):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[order[unresolved]] = np.maximum.accumulate(unresolved * is_group_start)
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = order[unresolved]
        keys = rank[tied] * len(order) + rank[parent[tied]]
        parent[tied] = parent[parent[tied]]
        refined = _stable_argsort(keys)
        order[unresolved], keys = tied[refined], keys[refined]
    return order


def _induce_within_bucket(
    page: _Page, roots: _Suffixes, root_lcp: np.ndarray, direction: int
) -> tuple[_Suffixes, np.ndarray]:
    """Induce all suffixes within a multi-symbol bucket. Return them and the roots in sorted order, with LCP values."""
    n_roots = len(roots.root)
    bucket = roots.symbol[0] & _LOW_BITS_MASK
    levels = [roots]
    parents = [np.arange(n_roots)]
    offset = 0
    while len(levels[-1].root):
        inducers, induced = page.predecessors(levels[-1])
        in_bucket = np.flatnonzero(induced.symbol & _LOW_BITS_MASK == bucket)
        parents.append(offset + inducers[in_bucket])
        offset += len(levels[-1].root)
        levels.append(induced.take(in_bucket))
    if offset == n_roots:
        return roots, root_lcp
    suffixes = _Suffixes(*map(np.concatenate, zip(*levels)))
    parent = np.concatenate(parents)
    order = _order_chains(
        2 * direction * (suffixes.symbol >> BUCKET_BITS) + suffixes.is_seed,
        parent.copy(),
        n_roots,
    )

    # For each adjacent pair, follow the parent pointers towards the roots while the symbols match.
    left = order[:-1].copy()
    right = order[1:].copy()
    lcp = np.zeros(len(order), np.int32)
    active = np.arange(len(left))
    while len(active):
        active = active[np.minimum(left[active], right[active]) >= n_roots]
        active = active[suffixes.symbol[left[active]] == suffixes.symbol[right[active]]]
        left[active], right[active] = parent[left[active]], parent[right[active]]
        lcp[active + 1] += 1
    matching = np.flatnonzero(suffixes.symbol[left] == suffixes.symbol[right])
    left, right = left[matching], right[matching]
    extra_lcp = np.minimum(suffixes.run[left], suffixes.run[right])
    root_pairs = np.flatnonzero(np.maximum(left, right) < n_roots)
    extra_lcp[root_pairs] = range_minima(
        root_lcp, left[root_pairs] + 1, right[root_pairs] + 1
    )
    lcp[matching + 1] += extra_lcp
    return suffixes.take(order), lcp


class _Sweep:
    """The priority queue and LCP state of one sweep.

    The LCP of two consecutive tuples with the same symbol is one plus the minimum LCP between the suffixes that induced
    them. Those may be on different pages, so each queued tuple stores the partial minimum before its inducer (``lcp``)
    and after it (``lcp_after``), along with the ``page`` number.
    """

    def __init__(self, spill_area: SpillArea, direction: int) -> None:
        self._queue = SpillQueue(spill_area)
        self._direction = direction
        self._page_minima: list[int] = []
        self._last = {"symbol": -1, "run": 0, "page": -1, "lcp_after": 0}

    def push(self, tuples: pa.RecordBatch, lcp_after: np.ndarray, page: int) -> None:
        """Enqueue induced tuples, or seeds if ``page`` is -1. Seeds sort after the induced tuples of their bucket."""
        pages = np.full(tuples.num_rows, page, np.int32)
        tuples = tuples.append_column("lcp_after", pa.array(lcp_after)).append_column(
            "page", pa.array(pages)
        )
        self._queue.push(
            tuples,
            2 * self._direction * (tuples["symbol"].to_numpy() & _LOW_BITS_MASK)
            + (page < 0),
        )

    def _settle_lcp(self, page: _Page, roots: _Suffixes) -> np.ndarray:
        current = {name: page[name][roots.root] for name in self._last}
        previous = {
            name: np.insert(values[:-1], 0, self._last[name])
            for name, values in current.items()
        }
        self._last = {name: values[-1] for name, values in current.items()}
        lcp = page["lcp"][roots.root] * (current["symbol"] == previous["symbol"])
        boundaries = np.flatnonzero(
            (current["page"] != previous["page"])
            & (current["symbol"] == previous["symbol"])
        )
        # A seed and an induced suffix diverge after their runs: one continues with a larger symbol, the other a smaller.
        seeds = boundaries[roots.is_seed[boundaries]]
        induced = boundaries[~roots.is_seed[boundaries]]
        lcp[seeds] = np.minimum(current["run"][seeds], previous["run"][seeds])
        if len(induced):
            gap_minima = range_minima(
                np.array(self._page_minima),
                previous["page"][induced] + 1,
                current["page"][induced],
            )
            lcp[induced] = np.minimum(
                lcp[induced], np.minimum(gap_minima, previous["lcp_after"][induced]) + 1
            )
        return lcp

    def _induce(
        self, page: _Page, suffixes: _Suffixes, lcp: np.ndarray, is_multi_symbol: bool
    ) -> None:
        inducers, induced = page.predecessors(suffixes)
        order = _stable_argsort(self._direction * (induced.symbol >> BUCKET_BITS))
        if is_multi_symbol:
            order = order[
                np.count_nonzero(
                    induced.symbol & _LOW_BITS_MASK
                    == suffixes.symbol[0] & _LOW_BITS_MASK
                ) :
            ]
        if len(order):
            ends = inducers[order] + 1
            induced = induced.take(order)
            starts = np.append(
                0, ends[:-1] * (induced.symbol[1:] == induced.symbol[:-1])
            )
            lcp_after = np.minimum.accumulate(np.insert(lcp[::-1], 0, _INFINITE_LCP))[
                ::-1
            ]
            tuples = page.tuples(induced, lcp=range_minima(lcp, starts, ends) + 1)
            self.push(tuples, lcp_after[ends], len(self._page_minima))
        self._page_minima.append(lcp.min())

    def run(self) -> Iterator[tuple[_Page, _Suffixes, np.ndarray]]:
        while self._queue:
            min_key = self._queue.least()
            is_multi_symbol = min_key >> 1 & 1 == 0
            keys = (
                [min_key, min_key + 1]
                if is_multi_symbol and min_key & 1 == 0 and min_key + 1 in self._queue
                else [min_key]
            )
            page = _Page(
                pa.concat_batches(
                    [self._queue.pop(key, whole=is_multi_symbol) for key in keys]
                ),
                self._direction,
            )
            suffixes = page.sorted_roots()
            lcp = self._settle_lcp(page, suffixes)
            if is_multi_symbol:
                suffixes, lcp = _induce_within_bucket(
                    page, suffixes, lcp, self._direction
                )
            self._induce(page, suffixes, lcp, is_multi_symbol)
            yield page, suffixes, lcp


def _run_sweep(
    seeds: Iterable[pa.RecordBatch], spill_area: SpillArea, direction: int
) -> Iterator[tuple[_Page, _Suffixes, np.ndarray]]:
    """Run a sweep from ``seeds``. Pages arrive in sweep order, but the rows and LCP values within each are reversed."""
    sweep = _Sweep(spill_area, direction)
    boundary_lcp = 0
    for tuples in seeds:
        lcp = np.insert(tuples["lcp"].to_numpy()[::-1], 0, boundary_lcp)
        reversed_tuples = tuples.drop_columns("lcp").take(
            np.arange(tuples.num_rows)[::-1]
        )
        sweep.push(
            reversed_tuples.append_column("lcp", pa.array(lcp[:-1])), lcp[1:], page=-1
        )
        boundary_lcp = lcp[-1]
    return sweep.run()


def induce_suffixes(
    seeds: Iterable[pa.RecordBatch], spill_area: SpillArea
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and LCP values of all suffixes in descending order, induced from the sorted local minima.

    ``seeds`` are the tuples of the suffixes that start at a local minimum of the text (LMS suffixes) or end a string.
    Each page is in descending order, and the page with the smallest suffixes comes first.
    """
    descending_seeds = SpillQueue(spill_area)
    for page_number, (page, suffixes, lcp) in enumerate(
        _run_sweep(seeds, spill_area, direction=1)
    ):
        # Drop the seeds, since the second sweep induces them again. String ends are never induced, so keep those.
        retained = np.flatnonzero(
            ~suffixes.is_seed | (suffixes.symbol <= _LOW_BITS_MASK)
        )
        descending_seeds.push(
            page.falling_tuples(suffixes.take(retained), lcp[retained]), -page_number
        )
    for page, suffixes, lcp in _run_sweep(
        (tuples for _, tuples in descending_seeds.drain()), spill_area, direction=-1
    ):
        yield page["position"][suffixes.root] - suffixes.depth, lcp
