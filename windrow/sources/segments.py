"""Determine the read order of a topic's stored batches (*segments*)."""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from graphlib import CycleError, TopologicalSorter
from itertools import pairwise
from typing import NamedTuple


class OffsetRange(NamedTuple):
    """The first and last offset of one partition within a segment."""

    partition: int
    first: int
    last: int
    segment: str


def _infer_segment_order(offset_ranges: list[OffsetRange]) -> list[str]:
    """Topologically sort segments, given their sorted offset ranges.

    If partitions disagree on the order, fall back to the order of first appearance.
    """
    predecessors = {offset_range.segment: [] for offset_range in offset_ranges}
    for previous, current in pairwise(offset_ranges):
        if previous.partition == current.partition:
            predecessors[current.segment].append(previous.segment)
    try:
        return list(TopologicalSorter(predecessors).static_order())
    except CycleError:
        return list(predecessors)


def iter_ordered_segment_groups(
    offset_ranges: Iterable[OffsetRange],
) -> Iterator[list[str]]:
    """Yield all segments in groups, with each partition's offsets non-decreasing across groups.

    Segments share a group when their offset ranges overlap or partitions disagree on their
    order. Offsets are never compared across partitions.
    """
    offset_ranges = sorted(offset_ranges)
    pending = defaultdict(deque)
    ranges_by_segment = defaultdict(list)
    for offset_range in offset_ranges:
        pending[offset_range.partition].append(offset_range)
        ranges_by_segment[offset_range.segment].append(offset_range)

    group, visited, max_offsets = [], set(), {}
    for segment in _infer_segment_order(offset_ranges):
        group.append(segment)
        visited.add(segment)
        for partition, _, last, _ in ranges_by_segment[segment]:
            max_offsets[partition] = max(last, max_offsets.get(partition, last))
            while pending[partition] and pending[partition][0].segment in visited:
                pending[partition].popleft()
        if all(
            last <= pending[p][0].first for p, last in max_offsets.items() if pending[p]
        ):
            yield group
            group = []
