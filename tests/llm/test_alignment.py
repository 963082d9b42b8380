"""Test the banded aligner and its pruning against exhaustive scoring."""

import random
from itertools import pairwise

import numpy as np
import pytest

from watchmill.llm.alignment import Aligner, MatchBlock


class UnprunedAligner(Aligner):
    def _hopeless(self, text, source):
        return False


@pytest.mark.parametrize(
    "settings", [(4, 8, 32), (1, 16, 16), (0.5, 2, 3), (2, 0, 500)]
)
def test_pruning_does_not_change_alignment(settings):
    rng = random.Random(3)
    anchors = [MatchBlock(0, 0, 1)]
    for _ in range(300):
        vocabulary = range(rng.choice([2, 8, 40, 1000]))
        edit_rate = rng.random()
        source = rng.choices(vocabulary, k=rng.randrange(100))
        text = []
        for word in source:
            is_edited = rng.random() < edit_rate
            text += rng.choices(vocabulary, k=rng.randrange(3)) if is_edited else [word]
        pair = np.array([-1, *text]), np.array([-1, *source])
        expected = UnprunedAligner(*settings).through(*pair, anchors)
        assert Aligner(*settings).through(*pair, anchors) == expected


def global_alignment_score(text, source, edit_cost):
    row = [-edit_cost * j for j in range(len(source) + 1)]
    for word in text:
        prev_row, row = row, [row[0] - edit_cost]
        for j, source_word in enumerate(source):
            diagonal = prev_row[j] + (1 if word == source_word else -edit_cost)
            row.append(max(diagonal, prev_row[j + 1] - edit_cost, row[j] - edit_cost))
    return row[-1]


def test_gap_between_anchors_is_aligned_optimally():
    rng = random.Random(4)
    aligner = Aligner(edit_cost=4, band=12, max_drop=100)
    for _ in range(500):
        gap, source_gap = (rng.choices(range(5), k=rng.randrange(12)) for _ in range(2))
        anchors = [
            MatchBlock(0, 0, 1),
            MatchBlock(len(gap) + 1, len(source_gap) + 1, 1),
        ]
        blocks = aligner.through(
            np.array([-1, *gap, -2]), np.array([-1, *source_gap, -2]), anchors
        )
        num_edits = sum(
            block.edits_to(next_block) for block, next_block in pairwise(blocks)
        )
        num_matches = sum(block.size for block in blocks[1:-1])
        assert num_matches - 4 * num_edits == global_alignment_score(gap, source_gap, 4)
