"""Non-recursive suffix array construction by grouping (GSACA).

See Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016).

The first phase groups suffixes by their longest Lyndon prefix. It starts with one group per first
byte and visits the groups in descending order. The members of a visited group extend the prefix
of their previous smaller suffix, which therefore moves to a new group just above its old one. The
second phase scans the suffixes in ascending order and fills each group from the front.

The sort is vectorized across many short texts: each round of numpy calls processes the next group
of every text. Texts of similar length should therefore be batched together.
"""

import numpy as np

from envtally.llm.arrays import (
    run_start_mask,
    sizes_to_row_indices,
    concat_ranges,
    runs,
)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text in a ragged byte array, as positions in ``data``."""
    offsets = np.unique(offsets)
    groups = _SuffixGroups(data, offsets)
    groups.refine()
    return groups.emit()


class _SuffixGroups:
    """Suffix positions, stored by group in ``order``. A group's id is its first slot there."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.bounds = offsets
        self.none = len(data)
        positions = np.arange(len(data))
        sorted_keys = np.sort(
            (sizes_to_row_indices(np.diff(offsets)) << 8 | data) << 32 | positions
        )
        self.order = sorted_keys & 0xFFFFFFFF
        self.slot = np.empty_like(positions)
        self.slot[self.order] = positions

        group_starts, group_sizes = runs(run_start_mask(sorted_keys >> 32))
        self.group = np.repeat(group_starts, group_sizes)[self.slot]
        self.end = np.empty_like(positions)
        self.end[group_starts] = group_starts + group_sizes

        # Unvisited positions form a doubly linked list. Once a position is unlinked, ``left``
        # points to its previous smaller suffix.
        self.left = self._predecessors()
        self.right = np.arange(1, len(data) + 2)
        self.right[offsets[1:] - 1] = self.none

    def _predecessors(self) -> np.ndarray:
        predecessors = np.arange(-1, self.none)
        predecessors[self.bounds[:-1]] = self.none
        return predecessors

    def refine(self) -> None:
        """Refine the groups of every text, visiting them in descending order."""
        lo, hi = self.bounds[:-1], self.bounds[1:]
        while len(hi):
            group_starts = self.group[self.order[hi - 1]]
            members = np.sort(
                self.order[concat_ranges(group_starts, hi - group_starts)]
            )
            self._promote(*self._unlink(members))
            unfinished = group_starts > lo
            lo, hi = lo[unfinished], group_starts[unfinished]

    def _unlink(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unlink ``members``; return their parents (previous smaller suffixes) and child counts."""
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = self.left[members[1:]] != members[:-1]
        run_starts, child_counts = runs(is_run_start)
        parents = self.left[members[run_starts]]
        successors = self.right[members[run_starts + child_counts - 1]]
        self.left[members] = np.repeat(parents, child_counts)
        self.right[parents], self.left[successors] = successors, parents
        has_parent = parents != self.none
        return parents[has_parent], child_counts[has_parent]

    def _promote(self, parents: np.ndarray, child_counts: np.ndarray) -> None:
        """Move parents to new groups at the end of their old ones, by ascending child count."""
        keys = self.group[parents] << 32 | child_counts
        key_order = np.argsort(keys, kind="stable")
        parents = parents[key_order]
        keys = keys[key_order]
        old_groups = keys >> 32
        run_starts, moved_counts = runs(run_start_mask(old_groups))
        self.end[old_groups[run_starts]] -= moved_counts
        sources = self.slot[parents]
        targets = concat_ranges(self.end[old_groups[run_starts]], moved_counts)

        self.order[sources] = self.none
        displaced = self.order[targets]
        displaced = displaced[displaced != self.none]
        vacated = sources[sources < self.end[old_groups]]
        self.order[vacated], self.slot[displaced] = displaced, vacated
        self.order[targets], self.slot[parents] = parents, targets

        run_starts, group_sizes = runs(run_start_mask(keys))
        new_groups = targets[run_starts]
        self.group[parents] = np.repeat(new_groups, group_sizes)
        self.end[new_groups] = new_groups + group_sizes

    def emit(self) -> np.ndarray:
        """Sort each group by the suffix after its common prefix and return the suffix arrays.

        The prefixes that end just before a suffix are found by following the previous-smaller
        pointers from its predecessor. The empty suffix at the end of the text is processed first.
        """
        predecessors = self._predecessors()
        next_slot = np.arange(self.none)
        placed = np.arange(self.none + 1) == self.none
        scan_idx, stop = self.bounds[:-1], self.bounds[1:]
        cursor = stop - 1
        while len(cursor):
            pending = (~placed[cursor]).nonzero()[0]
            positions = cursor[pending]
            groups = self.group[positions]
            self.order[next_slot[groups]] = positions
            next_slot[groups] += 1
            placed[positions] = True
            cursor[pending] = self.left[positions]

            exhausted = placed[cursor]
            cursor = np.where(exhausted, predecessors[self.order[scan_idx]], cursor)
            scan_idx = scan_idx + exhausted
            if not (unfinished := scan_idx < stop).all():
                cursor = cursor[unfinished]
                scan_idx = scan_idx[unfinished]
                stop = stop[unfinished]
        return self.order
