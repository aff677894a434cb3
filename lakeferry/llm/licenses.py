"""Detect license notices by aligning documents with templates using patience diff.

Words that occur exactly once in both a text window and a template are candidate anchors. Their
longest increasing subsequence is kept, and the gaps between anchors are aligned recursively, since
more words become unique within a gap. Coverage is the fraction of template words that are aligned.

A vectorized prefilter skips alignment for most documents: bag-of-words overlap with a template is
an upper bound on coverage, and is computed for a whole batch at once. No shuffle is required.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    get,
    lit,
    make_valid_utf8,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from lakeferry.llm.batches import (
    EncodedWords,
    flatten_to_bytes,
    lengths_to_offsets,
    offsets_to_run_ids,
    slice_by_bytes,
    split_words,
)
from lakeferry.llm.license_templates import TEMPLATES, LicenseTemplate
from lakeferry.llm.workers import ship_package

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    least_coverage: float = 0.8,
) -> DataFrame:
    """Add columns to ``docs`` describing the license notices found anywhere in ``text``.

    Matching ignores case, punctuation and line breaks, and a notice may have up to 1.5 times as
    many words as its template. Among overlapping matches, the one with the highest count of aligned
    minus missing words is kept.

    ``notices`` lists the matches by position, each with ``license``, ``coverage``, and zero-based
    ``start`` and ``end`` character offsets. ``licenses`` holds the sorted distinct license names.
    ``license`` and ``coverage`` come from the first notice with the highest coverage. Null or
    unmatched text gets empty arrays, a null license and 0 coverage. The row count is preserved, and
    existing columns with these names are overwritten. Each invalid UTF-8 sequence counts as one
    replacement character.
    """
    if not 0 < least_coverage <= 1:
        raise ValueError("least_coverage must be above 0 and at most 1")
    ship_package(docs.sparkSession)
    scanner = _Scanner(templates, least_coverage)

    @arrow_udf(from_arrow_type(_NOTICES_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        results = [
            notices
            for chunk in slice_by_bytes(texts)
            for notices in scanner.scan(texts[chunk])
        ]
        return pa.array(results, _NOTICES_TYPE)

    max_coverage = array_max("notices.coverage")
    best_notice = get(
        "notices", (array_position("notices.coverage", max_coverage) - 1).cast("int")
    )
    return docs.withColumn("notices", scan(make_valid_utf8("text"))).withColumns(
        {
            "licenses": sort_array(array_distinct("notices.license")),
            "license": best_notice["license"],
            "coverage": coalesce(max_coverage, lit(0.0)),
        }
    )


def patience_alignment(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return index pairs of matching items in ``left`` and ``right``, increasing on both sides."""
    pairs = []
    gaps = [((-1, -1), (len(left), len(right)))]
    while gaps:
        (i, j), (i_end, j_end) = gaps.pop()
        relative_anchors = _find_anchors(left[i + 1 : i_end], right[j + 1 : j_end])
        anchors = [(i + 1 + a, j + 1 + b) for a, b in relative_anchors]
        if anchors:
            pairs += anchors
            gap_bounds = pairwise([(i, j), *anchors, (i_end, j_end)])
            gaps += [
                (low, high)
                for low, high in gap_bounds
                if min(np.subtract(high, low)) > 1
            ]
    return sorted(pairs)


def _find_anchors(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return index pairs for the longest common subsequence of items unique on both sides.

    If no shared item is unique on both sides, fall back to one pair for the least frequent one.
    """
    left_counts = Counter(left)
    right_counts = Counter(right)
    common = [(i, item) for i, item in enumerate(left) if item in right_counts]
    unique = [
        (i, right.index(item))
        for i, item in common
        if left_counts[item] == right_counts[item] == 1
    ]
    if unique or not common:
        return _longest_increasing_subsequence(unique)
    i, item = min(
        common, key=lambda entry: left_counts[entry[1]] + right_counts[entry[1]]
    )
    return [(i, right.index(item))]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence increasing in the second element, using patience sorting.

    Each pile stores a linked list of the subsequence that ends at its top element.
    """
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, node = [], chains[-1]
    while node:
        subsequence.append(node[0])
        node = node[1]
    return subsequence[::-1]


class _Match(NamedTuple):
    first_word: int
    last_word: int
    license: str
    aligned: int
    missing: int


class _Pattern:
    """A license template encoded as word IDs from the scanner's vocabulary."""

    def __init__(
        self, license: str, words: np.ndarray, required: np.ndarray, coverage: float
    ):
        self.license = license
        self.words = words.tolist()
        self.required = set(required.tolist())
        self.distinct, self.counts = np.unique(words, return_counts=True)
        self.needed = coverage * len(words) - 1e-9
        self.reach = len(words) + len(words) // 2

    def may_match(self, word_counts: np.ndarray) -> np.ndarray:
        """Return a mask of texts that have enough template words and all required words.

        ``word_counts`` is a term-document matrix with one column per text.
        """
        overlap = np.minimum(word_counts[self.distinct], self.counts[:, None]).sum(
            axis=0
        )
        return (overlap >= self.needed) & word_counts[list(self.required)].all(axis=0)

    def matches(self, word_ids: np.ndarray) -> Iterator[_Match]:
        """Yield matches by aligning candidate windows in descending order of word overlap."""
        starts = np.flatnonzero(np.isin(word_ids, self.distinct))
        overlap = np.zeros(len(starts), np.int64)
        for word_id, count in zip(self.distinct, self.counts):
            positions = starts[word_ids[starts] == word_id]
            window_counts = np.searchsorted(
                positions, starts + self.reach
            ) - np.searchsorted(positions, starts)
            overlap += np.minimum(window_counts, count)
        unmatched_ids = word_ids.copy()
        # On ties, prefer the latest window: it is the tightest, with no unrelated leading words.
        order = np.lexsort((-starts, word_ids[starts] != self.words[0], -overlap))
        for start in starts[order[overlap[order] >= self.needed]].tolist():
            window = unmatched_ids[start : start + self.reach]
            if window[0] < 0 or np.count_nonzero(window >= 0) < self.needed:
                continue
            aligned = [i for i, _ in patience_alignment(window.tolist(), self.words)]
            if len(aligned) >= self.needed and self.required <= set(
                window[aligned].tolist()
            ):
                first = start + aligned[0]
                last = start + aligned[-1]
                count = len(aligned)
                unmatched_ids[first : last + 1] = -1
                yield _Match(first, last, self.license, count, len(self.words) - count)


class _Scanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        template_texts = [
            text
            for template in templates
            for text in (template.text, template.required)
        ]
        words = split_words(
            _normalize_texts(pa.array(template_texts, pa.string())), _SEPARATORS
        )
        encoded = np.split(words.codes, words.offsets[1:-1])
        self.vocabulary = words.distinct
        self.patterns = [
            _Pattern(template.license, word_ids, required_ids, min_coverage)
            for template, word_ids, required_ids in zip(
                templates, encoded[::2], encoded[1::2]
            )
            if len(word_ids)
        ]

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the license notices found in each text."""
        texts = _normalize_texts(texts)
        words = split_words(texts, _SEPARATORS)
        word_ids = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        word_counts = np.zeros((len(self.vocabulary), len(texts)), np.int32)
        in_vocab = np.flatnonzero(word_ids >= 0)
        np.add.at(
            word_counts,
            (word_ids[in_vocab], offsets_to_run_ids(words.offsets)[in_vocab]),
            np.int32(1),
        )

        matches = [[] for _ in range(len(texts))]
        for pattern in self.patterns:
            for row in np.flatnonzero(pattern.may_match(word_counts)):
                start, stop = words.offsets[row : row + 2]
                matches[row] += pattern.matches(word_ids[start:stop])
        data, offsets = flatten_to_bytes(texts)
        return [
            (
                _build_notices(
                    _select_non_overlapping(row_matches), words, row, data, offsets
                )
                if row_matches
                else []
            )
            for row, row_matches in enumerate(matches)
        ]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII symbols with spaces, preserving character offsets."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    )


def _select_non_overlapping(matches: list[_Match]) -> list[_Match]:
    """Greedily select non-overlapping matches, ranked by aligned minus missing word count."""
    selected = []
    covered = np.zeros(max(match.last_word for match in matches) + 1, bool)
    for match in sorted(
        matches, key=lambda match: (match.missing - match.aligned, match)
    ):
        span = covered[match.first_word : match.last_word + 1]
        if not span.any():
            span[:] = True
            selected.append(match)
    return sorted(selected)


def _build_notices(
    matches: list[_Match],
    words: EncodedWords,
    row: int,
    data: np.ndarray,
    offsets: np.ndarray,
) -> list[dict]:
    is_char_start = data[offsets[row] : offsets[row + 1]] & 0xC0 != 0x80
    char_offsets = lengths_to_offsets(is_char_start)
    return [
        {
            "license": match.license,
            "coverage": match.aligned / (match.aligned + match.missing),
            "start": char_offsets[
                words.starts[words.offsets[row] + match.first_word] - offsets[row]
            ],
            "end": char_offsets[
                words.ends[words.offsets[row] + match.last_word] - offsets[row]
            ],
        }
        for match in matches
    ]
