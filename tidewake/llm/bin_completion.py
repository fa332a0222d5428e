"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002), on a histogram of lengths.

The search fills one bin at a time, starting with the longest remaining item and branching on its undominated
completions. A branch is pruned once its waste rules out a packing with fewer bins than the incumbent. Best-fit
decreasing also supplies incumbents, both for the full problem and for subproblems reached during the search.
"""

from collections.abc import Callable, Iterator, Sequence

Bin = tuple[int, ...]


def best_fit_decreasing(counts: Sequence[int]) -> list[Bin]:
    """Pack ``counts[n]`` items of each length n by best-fit decreasing. The bin capacity is ``len(counts) - 1``."""
    capacity = len(counts) - 1
    bins_by_residual: list[list[Bin]] = [[] for _ in counts]
    residual_mask = 0
    for length in range(capacity, 0, -1):
        for _ in range(counts[length]):
            residual, items = capacity, ()
            if feasible_mask := residual_mask >> length:
                residual = length + _lowest_set_bit(feasible_mask)
                items = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
            bins_by_residual[residual - length].append((*items, length))
            residual_mask |= 1 << (residual - length)
    return [items for bins in bins_by_residual for items in bins]


def lower_bound(counts: Sequence[int]) -> int:
    """Return a lower bound on the bin count, accounting for space beside long items that no other items can fill."""
    capacity = len(counts) - 1
    waste = unfilled = 0
    for residual in range(1, (capacity + 1) // 2):
        unfilled += residual * (counts[capacity - residual] - counts[residual])
        waste = max(waste, unfilled)
    return -(-(_total_length(counts) + waste) // capacity)


def complete_bins(counts: Sequence[int], max_steps: int) -> list[Bin]:
    """Return the best packing found in one descent plus ``max_steps`` steps. It is optimal if the search ends early."""
    return _BinCompletionSearch(counts, max_steps).run()


class _BinCompletionSearch:
    """Depth-first branch-and-bound search. Sets of lengths and subset sums are stored as integer bitsets."""

    def __init__(self, counts: Sequence[int], max_steps: int):
        self.counts = list(counts)
        self.capacity = len(counts) - 1
        self.total = _total_length(counts)
        self.present = sum(1 << length for length, count in enumerate(counts) if count)
        self.items_left, self.waste = sum(counts), 0
        self.best = best_fit_decreasing(counts)
        self.steps_left = len(self.best) + max_steps

    def run(self) -> list[Bin]:
        min_bins = lower_bound(self.counts)
        best_fit_threshold = self.items_left // 2
        packed_bins: list[Bin] = []
        branches = [self._fillings()]
        while branches and len(self.best) > min_bins and self.steps_left > 0:
            if len(packed_bins) == len(branches):
                self._move(packed_bins.pop(), +1)
            items = next(branches[-1], None)
            if items is None:
                branches.pop()
                continue
            packed_bins.append(items)
            self._move(items, -1)
            if self.items_left <= best_fit_threshold:
                self.best = min(
                    self.best, packed_bins + best_fit_decreasing(self.counts), key=len
                )
                best_fit_threshold = self.items_left // 2
            if self.items_left:
                branches.append(self._fillings())
        return self.best

    def _move(self, items: Bin, delta: int) -> None:
        """Remove a bin's items from the remaining counts (``delta=-1``) or restore them (``delta=+1``)."""
        for length in items:
            was_present = self.counts[length] > 0
            self.counts[length] += delta
            if was_present != (self.counts[length] > 0):
                self.present ^= 1 << length
        self.items_left += delta * len(items)
        self.waste -= delta * (self.capacity - sum(items))

    def _slack(self) -> int:
        """Return how much more space a packing can waste and still improve on the incumbent."""
        return (len(self.best) - 1) * self.capacity - self.total - self.waste

    def _fillings(self) -> Iterator[Bin]:
        """Yield the undominated completions for the longest item that stay within the waste bound, fullest first."""
        longest = self.present.bit_length() - 1
        residual = self.capacity - longest

        def get_count(length: int) -> int:
            return self.counts[length] - (length == longest)

        if self._slack() < 0:
            return
        if not residual or get_count(residual):
            # A single item that fills the bin exactly dominates every other completion.
            self.steps_left -= 1
            yield (longest, residual) if residual else (longest,)
            return
        # Exact-fit pairs are cheap to find. Try the most balanced first to save short items for later bins.
        for shorter in range(residual // 2, max(residual - longest, 1) - 1, -1):
            if (
                self.counts[shorter]
                and get_count(residual - shorter) > (2 * shorter == residual)
                and self._slack() >= 0
            ):
                self.steps_left -= 1
                yield longest, residual - shorter, shorter

        lengths = [
            length
            for length in range(min(residual, longest), 0, -1)
            if get_count(length)
        ]
        sums = _subset_sums(lengths, get_count, residual)
        reachable = sums[-1]
        while (
            reachable
            and residual - (target := reachable.bit_length() - 1) <= self._slack()
        ):
            reachable ^= 1 << target
            for subset in _iter_subsets_with_sum(
                lengths, get_count, sums, len(lengths), target
            ):
                self.steps_left -= 1
                if self.steps_left <= 0 or residual - target > self._slack():
                    return
                if (target, len(subset)) != (residual, 2) and not self._is_dominated(
                    longest, subset, residual - target
                ):
                    yield longest, *subset

    def _is_dominated(self, longest: int, subset: Bin, free_space: int) -> bool:
        """Check whether an excluded item could be added to the bin, or replace items of no greater total length."""
        items = (longest, *subset)
        excluded_mask = self.present
        for length in set(items):
            if self.counts[length] == items.count(length):
                excluded_mask ^= 1 << length
        single_sums = multi_sums = 0
        for length in subset:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        return bool(
            excluded_mask
            & (
                multi_sums
                | _dilate_bits((1 | single_sums | multi_sums) << 1, free_space)
            )
        )


def _subset_sums(
    lengths: list[int], get_count: Callable[[int], int], limit: int
) -> list[int]:
    """Return, for each n, a bitset of the subset sums up to ``limit`` reachable with items of the first n lengths."""
    sums, mask = [1], (2 << limit) - 1
    for length in lengths:
        reachable = sums[-1]
        for _ in range(min(get_count(length), limit // length)):
            reachable |= (reachable << length) & mask
        sums.append(reachable)
    return sums


def _iter_subsets_with_sum(
    lengths: list[int],
    get_count: Callable[[int], int],
    sums: list[int],
    end: int,
    target: int,
) -> Iterator[Bin]:
    """Yield the multisets drawn from ``lengths[:end]`` that sum to ``target``, those without short items first."""
    if not target:
        yield ()
        return
    for i, length in enumerate(lengths[:end]):
        if sums[i + 1] >> target & 1:
            for copies in range(1, min(get_count(length), target // length) + 1):
                if sums[i] >> (target - copies * length) & 1:
                    for longer_items in _iter_subsets_with_sum(
                        lengths, get_count, sums, i, target - copies * length
                    ):
                        yield longer_items + (length,) * copies


def _dilate_bits(bits: int, width: int) -> int:
    """Extend each set bit into a run of ``width`` bits toward the most significant end."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        bits |= bits << step
        covered += step
    return bits if width else 0


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _total_length(counts: Sequence[int]) -> int:
    return sum(length * count for length, count in enumerate(counts))
