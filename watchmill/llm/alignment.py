"""Banded seed-and-extend alignment of two word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Words checked by the early-exit bound. If it is inconclusive, the extension is computed in full.
_LOOKAHEAD = 64


class MatchBlock(NamedTuple):
    """A run of ``size`` matching words starting at ``at`` in a text and ``source_at`` in its source."""

    at: int
    source_at: int
    size: int

    @property
    def end(self) -> int:
        return self.at + self.size

    @property
    def source_end(self) -> int:
        return self.source_at + self.size

    def edits_to(self, next_block: MatchBlock) -> int:
        """Count the words substituted, inserted or deleted between this block and ``next_block``."""
        return max(next_block.at - self.end, next_block.source_at - self.source_end)


@dataclass(frozen=True)
class Aligner:
    """Aligns words, scoring a match as 1 and a substitution, insertion or deletion as ``-edit_cost``.

    An alignment stays within ``band`` diagonals of its seed block and stops once its score falls
    more than ``max_drop`` below the best so far (X-drop).
    """

    edit_cost: float
    band: int
    max_drop: float

    def through(
        self, text: np.ndarray, source: np.ndarray, seeds: Iterable[MatchBlock]
    ) -> list[MatchBlock]:
        """Align two sequences by chaining the seed blocks in order and extending in both directions."""
        blocks: list[MatchBlock] = []
        text_pos = source_pos = 0
        for block in seeds:
            overlap = max(0, text_pos - block.at, source_pos - block.source_at)
            if overlap >= block.size:
                continue
            block = MatchBlock(
                block.at + overlap, block.source_at + overlap, block.size - overlap
            )
            if blocks:
                matches = self._bridge(
                    text[text_pos : block.at], source[source_pos : block.source_at]
                )
                blocks += _steps_to_blocks(blocks[-1], matches)
                text_pos = blocks[-1].end
                source_pos = blocks[-1].source_end
            text_gap = text[text_pos : block.at]
            source_gap = source[source_pos : block.source_at]
            matches = self._extend(text_gap[::-1], source_gap[::-1])
            blocks += [
                MatchBlock(block.at - i, block.source_at - j, 1)
                for i, j in reversed(matches)
            ]
            blocks.append(block)
            text_pos, source_pos = block.end, block.source_end
        if blocks:
            blocks += _steps_to_blocks(
                blocks[-1], self._extend(text[text_pos:], source[source_pos:])
            )
        return blocks

    def stretches(
        self, blocks: Sequence[MatchBlock]
    ) -> Iterator[tuple[Sequence[MatchBlock], float]]:
        """Split an alignment into locally optimal segments and yield each with its score."""
        first = 0
        while first < len(blocks):
            score = best_score = blocks[first].size
            last = first
            for index in range(first + 1, len(blocks)):
                score -= self.edit_cost * blocks[index - 1].edits_to(blocks[index])
                if score < max(0, best_score - self.max_drop):
                    break
                score += blocks[index].size
                if score >= best_score:
                    best_score, last = score, index
            yield blocks[first : last + 1], best_score
            first = last + 1

    def _hopeless(self, text: np.ndarray, source: np.ndarray) -> bool:
        """Return True if every non-empty prefix alignment is guaranteed to have a negative score.

        A word scores at most 1 if it occurs within the band, and counts as an edit otherwise. Words
        next to a matched passage are usually unrelated, so this upper bound often avoids computing
        the dynamic programming table.
        """
        words = text[:_LOOKAHEAD].tolist()
        source_words = source[: _LOOKAHEAD + self.band].tolist()
        upper_bound = 0.0
        for pos, word in enumerate(words):
            if word not in source_words[max(pos - self.band, 0) : pos + self.band + 1]:
                upper_bound -= self.edit_cost
            else:
                # Matching the first word off the diagonal costs at least one edit.
                upper_bound += (
                    1 if pos or word == source_words[0] else 1 - self.edit_cost
                )
            if not -self.max_drop <= upper_bound < 0:
                return upper_bound < 0
        return len(words) == len(text)

    def _extend(self, text: np.ndarray, source: np.ndarray) -> list[tuple[int, int]]:
        """Return the 1-based match positions of the best prefix alignment of the two sequences."""
        return (
            []
            if self._hopeless(text, source)
            else self._matches(text, source, to_ends=False)
        )

    def _bridge(self, text: np.ndarray, source: np.ndarray) -> list[tuple[int, int]]:
        """Return the 1-based match positions in the gap between two seed blocks.

        The gap's edit cost applies either way, so matches inside it count even when there are too
        few to justify an extension. Falls back to an extension if the gap cannot be fully aligned.
        """
        is_disjoint = set(text.tolist()).isdisjoint(source.tolist())
        return [] if is_disjoint else self._matches(text, source, to_ends=True)

    def _matches(
        self, text: np.ndarray, source: np.ndarray, to_ends: bool
    ) -> list[tuple[int, int]]:
        """Fill the banded dynamic programming table and return the match positions.

        Traceback starts at the final cell if ``to_ends`` is set and that cell was reached, and at
        the highest-scoring cell otherwise.
        """
        unreachable = (-np.inf, None)
        best_score, best_path = 0.0, None
        row = {
            j: (-j * self.edit_cost, None)
            for j in range(min(self.band, len(source)) + 1)
        }
        for i in range(1, len(text) + 1):
            prev_row, row, word = row, {}, text.item(i - 1)
            for j in range(
                max(i - self.band, min(prev_row)), min(i + self.band, len(source)) + 1
            ):
                score, path = prev_row.get(j - 1, unreachable)
                if j - 1 in prev_row and word == source.item(j - 1):
                    score, path = score + 1, (i, j, path)
                else:
                    for candidate in (
                        prev_row.get(j, unreachable),
                        row.get(j - 1, unreachable),
                    ):
                        if candidate[0] > score:
                            score, path = candidate
                    score -= self.edit_cost
                if score >= best_score - self.max_drop:
                    row[j] = score, path
                if score >= best_score:
                    best_score, best_path = score, path
            if not row:
                break
        if to_ends and len(source) in row:
            _, best_path = row[len(source)]
        matches = []
        while best_path:
            i, j, best_path = best_path
            matches.append((i, j))
        return matches[::-1]


def _steps_to_blocks(
    block: MatchBlock, matches: Iterable[tuple[int, int]]
) -> list[MatchBlock]:
    return [
        MatchBlock(block.end + i - 1, block.source_end + j - 1, 1) for i, j in matches
    ]
