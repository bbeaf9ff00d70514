"""Bin packing by bin completion (Korf, 2003) for the items within a single task.

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at a time,
starting from the largest remaining item and branching over its undominated completions. A branch is
pruned when its wasted space exceeds what a packing with one bin fewer than the incumbent allows.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(bins_by_free_space, (size, 0))
        if index == len(bins_by_free_space):
            bins.append([])
            bins_by_free_space.append((capacity, len(bins) - 1))
        free_space, bin_index = bins_by_free_space.pop(index)
        bins[bin_index].append(size)
        insort(bins_by_free_space, (free_space - size, bin_index))
    return [tuple(sizes) for sizes in bins]


def complete_bins(
    sizes: Sequence[int], capacity: int, max_steps: int, max_steps_per_bin: int
) -> list[Bin]:
    """Pack all ``sizes``, each from 1 to ``capacity``, into no more bins than best-fit decreasing uses.

    Each step evaluates one completion. The packing is optimal if neither step limit is reached.
    """
    search = _BinCompletionSearch(sizes, capacity, max_steps_per_bin)
    incumbent = best_fit_decreasing(sizes, capacity)
    total_size = sum(sizes)
    lower_bound = max(
        -(-total_size // capacity), sum(2 * size > capacity for size in sizes)
    )
    packed_bins: list[Bin] = []
    branches = [search.fillings()]
    waste = max_depth = 0
    while branches and len(incumbent) > lower_bound:
        completion = next(branches[-1], None) if search.steps < max_steps else None
        if (
            completion
            and waste + capacity - sum(completion)
            <= (len(incumbent) - 1) * capacity - total_size
        ):
            search.take(completion)
            packed_bins.append(completion)
            branches.append(search.fillings())
            waste += capacity - sum(completion)
            continue
        if len(packed_bins) > max_depth or not search.distinct:
            max_depth = max(max_depth, len(packed_bins))
            incumbent = min(
                incumbent,
                packed_bins + best_fit_decreasing(search.stock.elements(), capacity),
                key=len,
            )
        branches.pop()
        if packed_bins:
            waste -= capacity - sum(packed_bins[-1])
            search.put_back(packed_bins.pop())
    return incumbent


class _BinCompletionSearch:
    """Search state that tracks unpacked items and generates completions for the next bin."""

    def __init__(
        self, sizes: Iterable[int], capacity: int, max_steps_per_bin: int
    ) -> None:
        self.stock = Counter(sizes)
        self.distinct = sorted(self.stock)
        self.steps = 0
        self._capacity = capacity
        self._max_steps_per_bin = max_steps_per_bin

    def take(self, sizes: Bin) -> None:
        for size in sizes:
            self.stock[size] -= 1
            if not self.stock[size]:
                del self.distinct[bisect_left(self.distinct, size)]

    def put_back(self, sizes: Bin) -> None:
        for size in sizes:
            if not self.stock[size]:
                insort(self.distinct, size)
            self.stock[size] += 1

    def fillings(self) -> Iterator[Bin]:
        """Yield the undominated completions containing the largest item, in order of increasing waste.

        ``stock`` must be in the same state each time the generator resumes.
        """
        if not self.distinct:
            return
        largest = self.distinct[-1]
        free_space = self._capacity - largest
        if self._is_left(free_space, (largest,)):
            self.steps += 1
            yield largest, free_space
            return
        inexact_fits = []
        for completion, waste in islice(
            self._maximal_fillings(largest), self._max_steps_per_bin
        ):
            self.steps += 1
            if waste:
                inexact_fits.append((completion, waste))
            elif not self._is_dominated(completion, waste):
                yield completion
        inexact_fits.sort(key=lambda entry: entry[1])
        yield from (
            completion
            for completion, waste in inexact_fits
            if not self._is_dominated(completion, waste)
        )

    def _maximal_fillings(self, largest: int) -> Iterator[tuple[Bin, int]]:
        """Yield non-increasing size sequences that cannot be extended, with their free space, larger sizes first."""
        selected = [largest]
        free_space = self._capacity - largest
        max_size = largest
        while True:
            size = self._largest_left(min(free_space, max_size), selected)
            if size:
                while size:
                    selected.append(size)
                    free_space -= size
                    size = self._largest_left(min(free_space, size), selected)
                yield tuple(selected), free_space
            elif len(selected) == 1:
                if max_size == largest:
                    yield (largest,), free_space
                return
            free_space += selected[-1]
            max_size = selected.pop() - 1

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return True if an unpacked item could be added, replace several items, or replace a smaller one."""
        other_sizes, subset_sums, multi_item_sums = completion[1:], set(), set()
        for size in other_sizes:
            multi_item_sums |= {size + subset_sum for subset_sum in subset_sums}
            subset_sums |= multi_item_sums | {size}
        return any(
            self._largest_left(size + waste, completion) > size
            for size in {0, *other_sizes}
        ) or any(
            self._largest_left(subset_sum + waste, completion) >= subset_sum
            for subset_sum in multi_item_sums
        )

    def _largest_left(self, max_size: int, selected: Sequence[int]) -> int:
        """Return the largest size up to ``max_size`` still available after excluding ``selected``, or 0 if none."""
        for index in range(bisect_right(self.distinct, max_size) - 1, -1, -1):
            if self._is_left(self.distinct[index], selected):
                return self.distinct[index]
        return 0

    def _is_left(self, size: int, selected: Sequence[int]) -> bool:
        return self.stock[size] > selected.count(size)
