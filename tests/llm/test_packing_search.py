"""The search for good packings against an exhaustive one, and its time on hard lengths."""

import random
import time
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from scoreline.llm.packing import best_fit, complete_bins, fillings


def counted(lengths, capacity):
    return np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)


def fewest(lengths, capacity):
    """Fewest sequences, trying every set of documents beside the longest one."""

    @cache
    def search(left):
        if not left:
            return 0
        longest, others = left[-1], left[:-1]
        best = len(left)
        for size in range(len(others) + 1):
            for chosen in combinations(range(len(others)), size):
                if longest + sum(others[at] for at in chosen) <= capacity:
                    rest = tuple(n for at, n in enumerate(others) if at not in chosen)
                    best = min(best, 1 + search(rest))
        return best

    return search(tuple(sorted(lengths)))


@pytest.mark.parametrize("seed", range(40))
def test_plans_need_no_more_sequences_than_an_exhaustive_search(seed):
    draw = random.Random(seed)
    capacity = draw.choice([10, 17, 30])
    lengths = [draw.randint(1, capacity) if seed % 2 else draw.randint(capacity // 5, capacity // 2) for _ in range(9)]
    counts = counted(lengths, capacity)
    plan = complete_bins(counts, capacity)
    assert sum(times for _, times in plan) == fewest(lengths, capacity)
    assert all(sum(chosen) <= capacity for chosen, _ in plan)
    assert sorted(n for chosen, times in plan for n in chosen * times) == sorted(lengths)


def test_fillings_are_full_and_undominated():
    counts = counted([3, 3, 4, 5, 7, 9], 12)
    # 3 + 4 gives way to 7 and 4 + 5 to 9; nothing else adds up to 12 or less without room for one more.
    assert fillings(counts, 12, 0) == [(9, 3), (7, 5)]
    assert fillings(counts, 2, 1) == [] and fillings(counts, 2, 2) == [()]


@pytest.mark.parametrize("most_steps", [1, 200, 10_000])
def test_hard_lengths_end_soon_with_a_whole_plan(most_steps):
    lengths = np.random.default_rng(1).integers(600, 760, 3000)
    counts = counted(lengths, 2048)
    start = time.monotonic()
    plan = complete_bins(counts, 2048, most_steps)
    assert time.monotonic() - start < 30
    assert sum(times for _, times in plan) <= sum(times for _, times in best_fit(counts, 2048))
    packed = counted([n for chosen, times in plan for n in chosen * times], 2048)
    assert (packed == counts).all()
