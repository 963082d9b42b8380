"""Detection of license texts and notices in documents.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003) into a small
inverted index that is shipped to every task. Each fingerprint hit gives a template and a position
in both the template and the document. That seeds a banded alignment, which measures how much of
the template is covered. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer

from watchmill.errors import ConfigurationError
from watchmill.llm.alignment import Aligner, MatchBlock
from watchmill.llm.batches import make_text_udf
from watchmill.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from watchmill.llm.words import hash_ngrams, segment_ids, split_words, winnow

MAX_TEMPLATE_WORDS = 2_000_000

# The band width and max score drop tolerate inserting or deleting a name or a short clause.
_ALIGNER = Aligner(edit_cost=1, band=16, max_drop=16)
_MATCHES_SCHEMA = """array<struct<license: string, coverage: double, matched_words: int,
    template_words: int, start: int, end: int, spans: array<struct<start: int, end: int>>>>"""


class _Candidate(NamedTuple):
    score: float
    coverage: float
    template: int
    blocks: Sequence[MatchBlock]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_coverage: float = 0.85,
    gram_words: int = 3,
    window: int = 4,
) -> DataFrame:
    """Return one row per full or partial template match in each ``text``.

    The output columns are ``doc_id``, ``license``, ``coverage`` (``matched_words`` divided by
    ``template_words``), the ``start`` and ``end`` code point offsets, and the ``spans`` of matched
    words in that range. A template is aligned wherever ``gram_words + window - 1`` of its words
    occur consecutively, or all of them if it is shorter. Among overlapping matches, the one with
    the highest alignment score is kept; ties are broken by higher coverage, then by template order.
    Case and punctuation are ignored.

    A partial match is reported regardless of coverage if its matched words exceed its edits by at
    least ``gram_words + window - 1``. Shorter matches can occur by chance, so they are reported
    only if they reach ``min_coverage`` of a short notice.

    Texts are scanned in full. A text with no match, including a null or empty one, produces a
    single row with a null ``license``. Duplicate rows and null ids are processed normally, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    index = _TemplateIndex(templates, gram_words, window)
    scan_udf = make_text_udf(
        lambda texts: index.scan(texts, min_coverage), _MATCHES_SCHEMA
    )
    return documents.select("doc_id", inline_outer(scan_udf("text")))


class _TemplateIndex:
    """Tokenized templates and an inverted index from winnowed fingerprints to their positions."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], gram_words: int, window: int
    ) -> None:
        words = split_words([template.text for template in templates])
        if not templates or np.diff(words.bounds).min() < gram_words:
            raise ConfigurationError(
                f"Give templates of at least {gram_words} words each"
            )
        if len(words.hashes) > MAX_TEMPLATE_WORDS:
            raise ConfigurationError(
                f"Scan for at most {MAX_TEMPLATE_WORDS:,} words at a time"
            )
        self._gram_words = gram_words
        self._sure_words = gram_words + window - 1
        self._licenses = [template.license for template in templates]
        self._words = [
            words.hashes[words.of(template_idx)]
            for template_idx in range(len(templates))
        ]
        self._postings: dict[int, list[tuple[int, int]]] = {}
        ngrams, bounds = hash_ngrams(words, gram_words)
        for template_idx, hashes in enumerate(np.split(ngrams, bounds[1:-1])):
            for pos in winnow(
                hashes, np.array([0, len(hashes)]), min(window, len(hashes))
            ).tolist():
                self._postings.setdefault(hashes.item(pos), []).append(
                    (template_idx, pos)
                )
        self._fingerprints = np.array(sorted(self._postings), np.uint64)

    def scan(self, texts: Sequence[str], min_coverage: float) -> list[list[dict]]:
        words = split_words(texts)
        ngrams, bounds = hash_ngrams(words, self._gram_words)
        nearest = self._fingerprints.take(
            np.searchsorted(self._fingerprints, ngrams), mode="clip"
        )
        hit_positions = np.flatnonzero(nearest == ngrams)
        hits_by_text = defaultdict(list)
        for text_idx, pos in zip(
            segment_ids(bounds)[hit_positions].tolist(), hit_positions.tolist()
        ):
            hits_by_text[text_idx].append(
                (pos - bounds.item(text_idx), ngrams.item(pos))
            )

        matches: list[list[dict]] = [[] for _ in texts]
        for text_idx, hits in hits_by_text.items():
            word_hashes = words.hashes[words.of(text_idx)]
            candidates = [
                candidate
                for candidate in self._align(word_hashes, hits)
                if candidate.score >= self._sure_words
                or candidate.coverage >= min_coverage
            ]
            for match in _remove_overlaps(candidates, len(word_hashes)):
                spans = [
                    words.characters(text_idx, *run)
                    for run in _find_contiguous_runs(match.blocks)
                ]
                matches[text_idx].append(
                    {
                        "license": self._licenses[match.template],
                        "coverage": match.coverage,
                        "matched_words": sum(block.size for block in match.blocks),
                        "template_words": len(self._words[match.template]),
                        "start": spans[0][0],
                        "end": spans[-1][1],
                        "spans": spans,
                    }
                )
        return matches

    def _align(
        self, word_hashes: np.ndarray, hits: Iterable[tuple[int, int]]
    ) -> Iterator[_Candidate]:
        """Extend an alignment from each seed hit not already covered by an earlier alignment."""
        aligned: set[tuple[int, int, int]] = set()
        for text_pos, fingerprint in hits:
            for template_idx, template_pos in self._postings[fingerprint]:
                if (template_idx, text_pos, template_pos) in aligned:
                    continue
                template = self._words[template_idx]
                blocks = _ALIGNER.through(
                    word_hashes,
                    template,
                    [MatchBlock(text_pos, template_pos, self._gram_words)],
                )
                for block in blocks:
                    offsets = range(block.size)
                    aligned.update(
                        (template_idx, block.at + i, block.source_at + i)
                        for i in offsets
                    )
                for segment, score in _ALIGNER.stretches(blocks):
                    coverage = sum(block.size for block in segment) / len(template)
                    yield _Candidate(score, coverage, template_idx, segment)


def _remove_overlaps(
    candidates: Iterable[_Candidate], num_words: int
) -> list[_Candidate]:
    covered, selected = np.zeros(num_words, bool), []
    for candidate in sorted(
        candidates, key=lambda c: (-c.score, -c.coverage, c.template)
    ):
        span_mask = covered[candidate.blocks[0].at : candidate.blocks[-1].end]
        if not span_mask.any():
            span_mask[:] = True
            selected.append(candidate)
    return sorted(selected, key=lambda c: c.blocks[0])


def _find_contiguous_runs(blocks: Iterable[MatchBlock]) -> list[list[int]]:
    runs: list[list[int]] = []
    for block in blocks:
        if runs and runs[-1][1] == block.at:
            runs[-1][1] = block.end
        else:
            runs.append([block.at, block.end])
    return runs
