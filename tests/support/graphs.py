"""Brute-force reference implementation of connected components."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


def reference_connected_components(groups: Iterable[Iterable[Hashable]]) -> list[set]:
    """Return the connected components formed by transitively merging groups that share a node."""
    components: list[set] = []
    for group in map(set, groups):
        overlapping = [component for component in components if component & group]
        components = [
            component for component in components if not component & group
        ] + [group.union(*overlapping)]
    return components
