"""Joins a region within one task, recursively splitting by pivots while that saves comparisons."""

from collections.abc import Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa

from starloom.llm.batches import mix64
from starloom.llm.jaccard.voronoi import (
    PIVOT_SAMPLE,
    assign_zones,
    choose_pivots,
    intersection_and_union_sizes,
    is_core,
    intersection_sizes,
)

# A region is either a self-join (all members are BOTH) or a join of its LEFT and RIGHT members.
LEFT, RIGHT, BOTH = 1, 2, 3

LINKS_SCHEMA = "set_id long, partner long, n_links long"

_MIN_PAIRS_TO_SPLIT = 64
_TILE = 256

# Indices into a region's list of members.
_Members = np.ndarray


def join_regions(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the similarity join for each region. Input rows must be sorted by ``region``.

    Individual pairs are not emitted. Each linked set gets its number of linked documents in the
    region, and a ``partner`` id shared by all sets in its connected component within the region.
    """
    for _, slices in groupby(
        _split_batches_by_region(batches), key=lambda rows: rows["region"][0]
    ):
        yield _Region(pa.concat_batches(slices), percent).join()


def to_numpy_arrays(lists: pa.ListArray) -> np.ndarray:
    """Convert an Arrow list column to an object array of NumPy arrays."""
    values = lists.values.to_numpy()
    offsets = lists.offsets.to_numpy()
    spans = zip(offsets, offsets[1:], strict=False)
    return np.fromiter((values[start:end] for start, end in spans), object, len(lists))


def _split_batches_by_region(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for _, run in groupby(batch["region"].to_pylist()):
            length = len(list(run))
            yield batch.slice(start, length)
            start += length


class _Region:
    def __init__(self, members: pa.RecordBatch, percent: int) -> None:
        self._percent = percent
        self._radius = 1 - percent / 100
        self._ids = members["set_id"].to_numpy()
        self._sides = members["side"].to_numpy()
        self._copies = members["copies"].to_numpy()
        self._sets = to_numpy_arrays(members["shingles"])
        self._earlier_cells = to_numpy_arrays(members["earlier_cells"])
        self._in_first_cell = members["earlier_cells"].value_lengths().to_numpy() == 0
        self._n_links = np.zeros(len(members), np.int64)
        self._roots = np.arange(len(members))

    def join(self) -> pa.RecordBatch:
        shuffled = np.argsort(mix64(self._ids))
        if self._sides[0] == BOTH:
            self._join(shuffled, None)
        else:
            self._join(
                *(shuffled[self._sides[shuffled] == side] for side in (LEFT, RIGHT))
            )
        has_links = self._n_links > 0
        return pa.record_batch(
            {
                "set_id": self._ids[has_links],
                "partner": self._ids[self._roots[has_links]],
                "n_links": self._n_links[has_links],
            }
        )

    def _join(self, left: _Members, right: _Members | None) -> None:
        """Find links between ``left`` and ``right``, or within ``left`` if ``right`` is None."""
        if _count_pairs(left, right) >= _MIN_PAIRS_TO_SPLIT:
            cores, partitions = self._split(left, right)
            if 2 * sum(_count_pairs(*part) for part in partitions) <= _count_pairs(
                left, right
            ):
                for core in cores:
                    self._link_all(*core)
                for part in partitions:
                    self._join(*part)
                return
        others = left if right is None else right
        for row, column in product(
            range(0, len(left), _TILE), range(0, len(others), _TILE)
        ):
            if right is not None or row <= column:
                is_diagonal = right is None and row == column
                self._compare(
                    left[row : row + _TILE],
                    others[column : column + _TILE],
                    is_diagonal,
                )

    def _split(
        self, left: _Members, right: _Members | None
    ) -> tuple[list[tuple], list[tuple]]:
        """Return the cores and the other zones and windows; each possible link is in exactly one."""
        groups = [left] if right is None else [left, right]
        sample = np.concatenate(
            [group[: PIVOT_SAMPLE // len(groups)] for group in groups]
        )
        pivots = choose_pivots(self._sets[sample], self._radius)
        assignments = [
            assign_zones(
                self._sets[group], self._in_first_cell[group], pivots, self._radius
            )
            for group in groups
        ]
        (left_zones, left_windows), (right_zones, right_windows) = (
            assignments[0],
            assignments[-1],
        )

        cores, partitions = [], []
        for a, b in product(np.unique(left_zones), np.unique(right_zones)):
            left_members = left[(left_zones == a) & left_windows[:, b]]
            right_members = groups[-1][(right_zones == b) & right_windows[:, a]]
            part = (left_members, None if right is None and a == b else right_members)
            if _count_pairs(*part) and (right is not None or a <= b):
                (cores if a == b and is_core(a) else partitions).append(part)
        return cores, partitions

    def _compare(self, left: _Members, right: _Members, is_diagonal: bool) -> None:
        n_shared, n_union = intersection_and_union_sizes(
            self._sets[left], self._sets[right]
        )
        linked = 100 * n_shared >= self._percent * n_union
        if not (self._in_first_cell[left].all() or self._in_first_cell[right].all()):
            linked &= (
                intersection_sizes(
                    self._earlier_cells[left], self._earlier_cells[right]
                )
                == 0
            )
        if is_diagonal:
            linked = np.triu(linked, 1)
        self._n_links[left] += linked @ self._copies[right]
        self._n_links[right] += self._copies[left] @ linked
        rows, columns = np.nonzero(linked)
        self._unite(left[rows], right[columns])

    def _link_all(self, left: _Members, right: _Members | None) -> None:
        if right is None:
            self._n_links[left] += self._copies[left].sum() - self._copies[left]
        else:
            self._n_links[left] += self._copies[right].sum()
            self._n_links[right] += self._copies[left].sum()
        members = left if right is None else np.concatenate([left, right])
        self._unite(members, np.full(len(members), members[0]))

    def _unite(self, left: _Members, right: _Members) -> None:
        while (unmerged := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[unmerged]]
            right = self._roots[right[unmerged]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while (self._roots != self._roots[self._roots]).any():
                self._roots = self._roots[self._roots]


def _count_pairs(left: _Members, right: _Members | None) -> int:
    return len(left) * (len(left) - 1) // 2 if right is None else len(left) * len(right)
