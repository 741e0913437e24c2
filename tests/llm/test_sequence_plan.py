"""Plans of sequences against the fewest possible, for made-up numbers of pieces."""

import random
from functools import cache

import pytest

from statframe.llm.sequence_slots import plan


def test_one_piece_of_each_length_pairs_with_the_next():
    assert sum(n for _, n in plan({size: 1 for size in range(342, 513)}, 1024)) == 86


@pytest.mark.parametrize("seed", range(300))
def test_pieces_over_a_third_need_as_few_sequences_as_possible(seed):
    draw = random.Random(seed)
    capacity = draw.choice([30, 31, 64])
    sizes = sorted(draw.randint(capacity // 3 + 1, capacity) for _ in range(draw.randint(1, 11)))

    @cache
    def pairs(left):
        if len(left) < 2:
            return 0
        first, rest = left[0], left[1:]
        return max([pairs(rest)] + [1 + pairs(rest[:k] + rest[k + 1:]) for k in range(len(rest)) if first + rest[k] <= capacity])

    found = plan({size: sizes.count(size) for size in sizes}, capacity)
    assert sorted(size for items, n in found for size in items * n) == sizes
    assert all(sum(items) <= capacity for items, _ in found)
    assert sum(n for _, n in found) == len(sizes) - pairs(tuple(sizes))
