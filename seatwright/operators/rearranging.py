"""Consolidate the classes of one cell while moving as few students as possible.

A block is a pair of its size and the number of its students already seated in its class. A class is a tuple of blocks
and a cell is a histogram of classes, so runtime depends on the class size and very little on the number of classes.

Cells with few blocks are solved exactly. Larger cells use a greedy heuristic: each step empties the cheapest class
whose blocks fit into the free seats of the others. If there is none, it repacks just enough of the emptiest classes to
save one, and each new class replaces the old one it overlaps most. This always reaches the tightest packing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise

from seatwright.operators.bin_packing import count_classes, solve_bin_packing

Blocks = tuple[tuple[int, int], ...]
Sizes = tuple[int, ...]
# Number of classes per (original blocks, current block sizes) entry. Both tuples are sorted in descending order.
Layout = Counter[tuple[Blocks, Sizes]]

EXACT_BLOCKS = 10


def layout(cell: Mapping[Blocks, int], emptied: int, class_size: int) -> Layout:
    """Return a layout with at least ``emptied`` empty classes. The tightest packing must allow that many."""
    return next(
        candidate
        for candidate in _generate_layouts(cell, emptied, class_size)
        if _count_empty_classes(candidate) >= emptied
    )


def compute_consolidation_costs(
    cell: Mapping[Blocks, int], max_emptied: int, class_size: int
) -> list[tuple[int, int]]:
    """Return incremental ``(classes emptied, students moved)`` batches with non-decreasing cost per class."""
    totals = [
        (0, 0),
        *(
            (_count_empty_classes(candidate), count_moved_students(candidate))
            for candidate in _generate_layouts(cell, max_emptied, class_size)
        ),
    ]
    batches = []
    for before, after in pairwise(totals):
        classes = after[0] - before[0]
        moved = after[1] - before[1]
        while batches and batches[-1][1] * classes > moved * batches[-1][0]:
            prev_classes, prev_moved = batches.pop()
            classes = classes + prev_classes
            moved = moved + prev_moved
        batches.append((classes, moved))
    return batches


def turnover(blocks: Blocks, sizes: Sizes) -> tuple[list[int], list[int]]:
    """Return the indices of outgoing blocks and the sizes of incoming blocks when a class changes to ``sizes``."""
    incoming_sizes, outgoing_indices = list(sizes), []
    for index, (size, _) in enumerate(blocks):
        if size in incoming_sizes:
            incoming_sizes.remove(size)
        else:
            outgoing_indices.append(index)
    return outgoing_indices, incoming_sizes


def count_moved_students(class_layout: Layout) -> int:
    return sum(count * _count_moved(*entry) for entry, count in class_layout.items())


def _count_moved(blocks: Blocks, sizes: Sizes) -> int:
    return sum(blocks[index][1] for index in turnover(blocks, sizes)[0])


def _count_staying(blocks: Blocks, sizes: Sizes) -> int:
    return sum(seated for _, seated in blocks) - _count_moved(blocks, sizes)


def _count_empty_classes(class_layout: Layout) -> int:
    return sum(count for (_, sizes), count in class_layout.items() if not sizes)


def _sort_descending(*sizes: int) -> Sizes:
    return tuple(sorted(sizes, reverse=True))


def _generate_layouts(
    cell: Mapping[Blocks, int], max_emptied: int, class_size: int
) -> Iterator[Layout]:
    """Generate layouts with an increasing number of empty classes. The greedy search stops at ``max_emptied``."""
    if sum(len(blocks) * count for blocks, count in cell.items()) <= EXACT_BLOCKS:
        return _generate_optimal_layouts(sorted(Counter(cell).elements()), class_size)
    return _generate_greedy_layouts(cell, max_emptied, class_size)


def _generate_optimal_layouts(
    classes: list[Blocks], class_size: int
) -> Iterator[Layout]:
    """Yield optimal layouts by bitmask dynamic programming over (blocks assigned, empty classes) states."""
    block_sizes = _sort_descending(*(size for blocks in classes for size, _ in blocks))
    full_mask = (1 << len(block_sizes)) - 1
    subsets = {
        mask: tuple(size for bit, size in enumerate(block_sizes) if mask >> bit & 1)
        for mask in range(full_mask + 1)
    }
    best = {(0, 0): (0, ())}
    for blocks in classes:
        choices = [
            (mask, _count_moved(blocks, sizes))
            for mask, sizes in subsets.items()
            if sum(sizes) <= class_size
        ]
        next_best = {}
        for (assigned_mask, empty_count), (moved, class_masks) in best.items():
            for mask, cost in choices:
                if not mask & assigned_mask:
                    state = (assigned_mask | mask, empty_count + (not mask))
                    candidate = (moved + cost, (*class_masks, mask))
                    next_best[state] = min(candidate, next_best.get(state, candidate))
        best = next_best
    for empty_count in range(1, len(classes)):
        if (full_mask, empty_count) in best:
            yield Counter(
                zip(classes, map(subsets.get, best[full_mask, empty_count][1]))
            )


def _generate_greedy_layouts(
    cell: Mapping[Blocks, int], max_emptied: int, class_size: int
) -> Iterator[Layout]:
    """Yield layouts greedily, applying each step in bulk across identical classes."""
    current = Counter(
        {
            (blocks, tuple(size for size, _ in blocks)): cell[blocks]
            for blocks in sorted(cell)
        }
    )
    while (remaining := max_emptied - _count_empty_classes(current)) > 0:
        in_use = Counter({entry: count for entry, count in current.items() if entry[1]})
        updated = _empty_one_class(in_use, class_size) or _repack_emptiest_classes(
            in_use, class_size
        )
        removed, delta = in_use - updated, updated - in_use
        repeats = min(
            -(-remaining // _count_empty_classes(delta)),
            *(in_use[entry] // count for entry, count in removed.items()),
        )
        delta.subtract(removed)
        current = current + Counter(
            {entry: repeats * count for entry, count in delta.items()}
        )
        yield current


def _empty_one_class(in_use: Layout, class_size: int) -> Layout | None:
    """Empty the class that moves the fewest students, using best fit. Return None if no class's blocks fit."""
    loads = Counter()
    for (_, sizes), count in in_use.items():
        loads[sum(sizes)] += count
    for blocks, sizes in sorted(
        in_use, key=lambda entry: (_count_staying(*entry), sum(entry[1]))
    ):
        target_loads = _find_best_fit_loads(
            sizes, loads - Counter([sum(sizes)]), class_size
        )
        if len(target_loads) == len(sizes):
            updated = _replace_layout_entry(in_use, blocks, sizes, ())
            for size, load in zip(sizes, target_loads):
                target_blocks, target_sizes = next(
                    entry for entry in updated if sum(entry[1]) == load
                )
                updated = _replace_layout_entry(
                    updated,
                    target_blocks,
                    target_sizes,
                    _sort_descending(size, *target_sizes),
                )
            return updated
    return None


def _find_best_fit_loads(
    sizes: Sizes, loads: Counter[int], class_size: int
) -> list[int]:
    """Return the load of the fullest class that fits each block, stopping at the first block that does not fit."""
    target_loads = []
    for size in sizes:
        load = max((load for load in +loads if load + size <= class_size), default=0)
        if not load:
            break
        target_loads.append(load)
        loads.update({load: -1, load + size: 1})
    return target_loads


def _replace_layout_entry(
    class_layout: Layout, blocks: Blocks, old_sizes: Sizes, new_sizes: Sizes
) -> Layout:
    return (
        class_layout - Counter([(blocks, old_sizes)]) + Counter([(blocks, new_sizes)])
    )


def _repack_emptiest_classes(in_use: Layout, class_size: int) -> Layout:
    """Repack a growing subset of the emptiest classes, capped per layout entry, until it fits in fewer classes."""
    entries, limit = sorted(in_use, key=lambda entry: sum(entry[1])), 2
    while True:
        selected = Counter(
            {entry: min(in_use[entry], limit) for entry in entries[:limit]}
        )
        size_counts = Counter()
        for (_, block_sizes), count in selected.items():
            size_counts.update(
                {size: count * block_sizes.count(size) for size in block_sizes}
            )
        sizes = _sort_descending(*size_counts)
        packing = solve_bin_packing(
            sizes, tuple(map(size_counts.get, sizes)), class_size
        )
        if count_classes(packing) < selected.total():
            packed = Counter()
            for pattern, count in packing:
                packed[
                    tuple(
                        size
                        for size, per_class in zip(sizes, pattern)
                        for _ in range(per_class)
                    )
                ] += count
            return in_use - selected + _match_by_overlap(selected, packed)
        if selected == in_use:
            raise ValueError("the cell's blocks need all of its classes")
        limit += -(-limit // 4)


def _match_by_overlap(existing: Layout, packed: Counter[Sizes]) -> Layout:
    """Match ``packed`` classes to ``existing`` ones, greatest overlap first. Unmatched classes become empty."""
    existing, matched = existing.copy(), Counter()
    pairs = [(entry, sizes) for entry in existing for sizes in packed]
    for entry, sizes in sorted(
        pairs, key=lambda pair: -_count_staying(pair[0][0], pair[1])
    ):
        count = min(existing[entry], packed[sizes])
        matched[entry[0], sizes] += count
        existing[entry] -= count
        packed[sizes] -= count
    for (blocks, _), count in existing.items():
        matched[blocks, ()] += count
    return +matched
