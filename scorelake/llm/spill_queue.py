"""A priority queue of Arrow rows that spills to disk when it exceeds its memory budget."""

from __future__ import annotations

import uuid
from collections import Counter, deque
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scorelake.sources.executors import resolve_filesystem


class _StoredPage(NamedTuple):
    path: str
    offset: int
    size: int
    num_rows: int


class SpillArea:
    """Manages the spill files for one task attempt's queues in a unique directory under ``location``.

    The directory is created on the first spill and deleted when the ``with`` block exits. Each file is written once
    and deleted after all of its pages have been read. ``queue_bytes`` is the memory budget per queue, and
    ``page_rows`` is the number of rows processed at a time.
    """

    def __init__(self, location: str, queue_bytes: int, page_rows: int) -> None:
        self.queue_bytes = queue_bytes
        self.page_rows = page_rows
        self.spilled_bytes = 0
        self._location = f"{location}/spill-{uuid.uuid4().hex}"
        self._file_system = self._folder = None
        self._unread: Counter[str] = Counter()

    def __enter__(self) -> SpillArea:
        return self

    def __exit__(self, *_: object) -> None:
        if self._folder:
            self._file_system.delete_dir(self._folder)

    def store(self, pages: list[pa.RecordBatch]) -> list[_StoredPage]:
        if not self._folder:
            self._file_system, self._folder = resolve_filesystem(self._location)
            self._file_system.create_dir(self._folder)
        path = f"{self._folder}/{uuid.uuid4().hex}"
        stored_pages = []
        with self._file_system.open_output_stream(path) as sink:
            for page in pages:
                offset = sink.tell()
                stored_pages.append(
                    _StoredPage(
                        path, offset, sink.write(page.serialize()), page.num_rows
                    )
                )
            self.spilled_bytes += sink.tell()
        self._unread[path] = len(stored_pages)
        return stored_pages

    def fetch(self, page: _StoredPage, schema: pa.Schema) -> pa.RecordBatch:
        with self._file_system.open_input_file(page.path) as source:
            source.seek(page.offset)
            batch = pa.ipc.read_record_batch(source.read_buffer(page.size), schema)
        self._unread[page.path] -= 1
        if not self._unread[page.path]:
            self._file_system.delete_file(page.path)
        return batch


def _split_by_priority(
    batch: pa.RecordBatch, priorities: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    if (priorities[1:] < priorities[:-1]).any():
        shifted = priorities - priorities.min()
        order = np.argsort(
            shifted.astype(np.min_scalar_type(shifted.max())), kind="stable"
        )
        batch = batch.take(order)
        priorities = priorities[order]
    boundaries = np.flatnonzero(priorities[1:] != priorities[:-1]) + 1
    for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
        yield int(priorities[start]), batch.slice(start, end - start)


class SpillQueue:
    """A bucket queue that returns rows by ascending integer priority, in FIFO order within each priority."""

    def __init__(self, spill_area: SpillArea) -> None:
        self._area = spill_area
        self._schema: pa.Schema | None = None
        # Within a bucket, spilled pages always precede in-memory pages.
        self._buckets: dict[int, deque[pa.RecordBatch | _StoredPage]] = {}
        self._held_bytes = 0

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def __contains__(self, priority: int) -> bool:
        return priority in self._buckets

    def least(self) -> int:
        return min(self._buckets)

    def push(self, batch: pa.RecordBatch, priorities: np.ndarray | int) -> None:
        """Enqueue a batch with either a single priority or one priority per row."""
        if not batch.num_rows:
            return
        for priority, rows in (
            _split_by_priority(batch, priorities)
            if np.ndim(priorities)
            else [(priorities, batch)]
        ):
            self._buckets.setdefault(priority, deque()).append(rows)
        self._schema = batch.schema
        # A slice retains its parent batch's buffers, so even popped rows count toward the budget until the next spill.
        self._held_bytes += batch.get_total_buffer_size()
        if self._held_bytes > self._area.queue_bytes:
            self._spill()

    def _spill(self) -> None:
        page_buckets, pages = [], []
        for bucket in self._buckets.values():
            buffered = []
            while bucket and isinstance(bucket[-1], pa.RecordBatch):
                buffered.append(bucket.pop())
            if buffered:
                batch = pa.concat_batches(buffered[::-1])
                page_rows = self._area.page_rows
                for start in range(0, batch.num_rows, page_rows):
                    page_buckets.append(bucket)
                    pages.append(batch.slice(start, page_rows))
        for bucket, page in zip(page_buckets, self._area.store(pages)):
            bucket.append(page)
        self._held_bytes = 0

    def pop(self, priority: int, whole: bool = False) -> pa.RecordBatch:
        """Dequeue about one page of the oldest rows with the given priority, or all of them if ``whole`` is set."""
        bucket = self._buckets[priority]
        pages = []
        row_count = 0
        while bucket and (
            whole or not pages or row_count + bucket[0].num_rows <= self._area.page_rows
        ):
            page = bucket.popleft()
            pages.append(
                page
                if isinstance(page, pa.RecordBatch)
                else self._area.fetch(page, self._schema)
            )
            row_count += page.num_rows
        if not bucket:
            del self._buckets[priority]
        return pa.concat_batches(pages) if len(pages) > 1 else pages[0]

    def drain(self) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Empty the queue, yielding one batch per priority in ascending order."""
        for priority in sorted(self._buckets):
            yield priority, self.pop(priority, whole=True)
