"""Detect licence names and notices using a word-level generalised suffix automaton.

Streaming a document through the automaton yields its matching statistics: for each word, the longest
substring ending there that occurs in any template. A name matches when it is a suffix of that
substring. Long partial matches of a notice are chained, so edited or reflowed copies are still detected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchworks.llm.licence_texts import FAMILY_NAMES, NOTICES, OTHER_NAMES
from pitchworks.llm.tasks import with_arrow_columns, to_utf8_bytes
from pitchworks.llm.words import ALPHANUMERIC, Vocabulary, split_words, find_true_runs

# Minimum length of a partial notice match. Shorter matches are common in ordinary text.
MIN_MATCH_WORDS = 5
# Maximum number of words inserted or deleted between two chained matches.
MAX_GAP_WORDS = 20


class SuffixAutomaton:
    """Automaton that accepts every substring of a set of token sequences (Blumer et al., 1987)."""

    def __init__(self, templates: Sequence[Sequence[int]]):
        self._edges: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for template_id, tokens in enumerate(templates):
            state = 0
            for end, token in enumerate(tokens, start=1):
                state = self._extend(state, token)
                prefixes.append((state, template_id, end))
        # For each state, the (template id, end position) pairs where its substrings occur.
        self.endings: list[list[tuple[int, int]]] = [[] for _ in self._edges]
        for state, template_id, end in prefixes:
            while state:
                self.endings[state].append((template_id, end))
                state = self._link[state]
        # For each state, the ids of the templates that are suffixes of its longest substring.
        self.completed: list[list[int]] = [[] for _ in self._edges]
        for state, template_id, end in prefixes:
            if end == len(templates[template_id]):
                self.completed[state].append(template_id)
        for state in sorted(range(1, len(self._edges)), key=self._longest.__getitem__):
            self.completed[state] += self.completed[self._link[state]]

    def _add(self, max_length: int, suffix_link: int, edges: dict[int, int]) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._edges.append(edges)
        return len(self._edges) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self._edges[state]:
            return self._tighten(state, token)
        new_state = self._add(self._longest[state] + 1, 0, {})
        while state >= 0 and token not in self._edges[state]:
            self._edges[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._tighten(state, token)
        return new_state

    def _tighten(self, state: int, token: int) -> int:
        """Return the target state of a transition, cloning it first if it also represents longer substrings."""
        target = self._edges[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            self._longest[state] + 1, self._link[target], dict(self._edges[target])
        )
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(token) == target:
            self._edges[state][token] = clone
            state = self._link[state]
        return clone

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest accepted substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._edges[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._edges[state]:
                state = self._edges[state][token]
                length = length + 1
            yield state, length


class _MatchChain(NamedTuple):
    """A document word span from `start` to `end` that matches `covered` words of a notice up to `notice_end`."""

    covered: int
    start: int
    end: int
    notice_end: int


def _find_best_chains(matches: list[_MatchChain]) -> list[_MatchChain]:
    """Return the best chain ending at each match. `matches` must be for one notice and sorted by end position."""
    chains: list[_MatchChain] = []
    for match in matches:
        best_chain = match
        for prev_chain in reversed(chains):
            if prev_chain.end < match.start - MAX_GAP_WORDS:
                break
            notice_delta = match.notice_end - prev_chain.notice_end
            gain = min(match.covered, match.end - prev_chain.end, notice_delta)
            if gain > 0 and notice_delta <= match.covered + MAX_GAP_WORDS:
                best_chain = max(
                    best_chain,
                    match._replace(
                        covered=prev_chain.covered + gain, start=prev_chain.start
                    ),
                )
        chains.append(best_chain)
    return chains


class _LicenceScanner:
    def __init__(
        self, names: Mapping[str, str], notices: Mapping[str, str], min_coverage: float
    ):
        self._names = list(names)
        self._min_coverage = min_coverage
        self._labels = [*names.values(), *notices]
        words = split_words(
            [text.encode() for text in (*names, *notices.values())], ALPHANUMERIC
        )
        self._vocabulary = Vocabulary(words.hashes)
        self._sizes = words.counts.tolist()
        tokens = self._vocabulary.numbers(words.hashes).tolist()
        self._automaton = SuffixAutomaton(
            [tokens[start:end] for start, end in pairwise(words.offsets)]
        )
        self._shortest = min([MIN_MATCH_WORDS, *self._sizes])

    def scan(self, texts: pa.Array) -> list:
        """Return the word count and licence findings for each text."""
        words = split_words(texts.to_pylist(), ALPHANUMERIC)
        tokens = np.insert(self._vocabulary.numbers(words.hashes), words.offsets[1:], 0)
        text_starts = words.offsets + np.arange(len(texts) + 1)
        # Out-of-vocabulary words reset the automaton, so only runs of in-vocabulary words need scanning.
        starts, ends = find_true_runs(tokens > 0)
        is_long_enough = ends - starts >= self._shortest
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        runs_by_text = [[] for _ in range(len(texts))]
        for text_idx, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            runs_by_text[text_idx].append(
                (start - int(text_starts[text_idx]), tokens[start:end].tolist())
            )
        return [words.counts, [self._findings(runs) for runs in runs_by_text]]

    def _findings(self, runs: list[tuple[int, list[int]]]) -> list[tuple]:
        findings, matches = [], defaultdict(list)
        for run_start, tokens in runs:
            statistics = pairwise(
                [*self._automaton.matching_statistics(tokens), (0, 0)]
            )
            for end, ((state, length), (_, next_length)) in enumerate(
                statistics, start=run_start + 1
            ):
                if length < self._shortest:
                    continue
                findings += [
                    (
                        end - self._sizes[template_id],
                        end,
                        self._labels[template_id],
                        self._names[template_id],
                        1.0,
                    )
                    for template_id in self._automaton.completed[state]
                    if template_id < len(self._names)
                    and self._sizes[template_id] <= length
                ]
                # Chain only maximal matches, skipping any that the next token extends.
                for template_id, notice_end in (
                    self._automaton.endings[state] if next_length <= length else ()
                ):
                    if template_id >= len(self._names) and length >= min(
                        self._sizes[template_id], MIN_MATCH_WORDS
                    ):
                        matches[template_id].append(
                            _MatchChain(length, end - length, end, notice_end)
                        )
        return sorted(
            findings + self._notices(matches), key=lambda finding: finding[:3]
        )

    def _notices(self, matches: dict[int, list[_MatchChain]]) -> list[tuple]:
        """Return findings for chains that meet the minimum coverage. On overlap, prefer the most matched words."""
        chains = [
            (chain, template_id)
            for template_id, template_matches in matches.items()
            for chain in _find_best_chains(template_matches)
            if chain.covered >= self._min_coverage * self._sizes[template_id]
        ]
        findings, used_positions = [], set()
        for chain, template_id in sorted(
            chains, key=lambda pair: (-pair[0].covered, self._sizes[pair[1]])
        ):
            if used_positions.isdisjoint(range(chain.start, chain.end)):
                used_positions.update(range(chain.start, chain.end))
                coverage = chain.covered / self._sizes[template_id]
                findings.append(
                    (chain.start, chain.end, self._labels[template_id], None, coverage)
                )
        return findings


def scan_licences(
    docs: DataFrame,
    names: Mapping[str, str] = FAMILY_NAMES | OTHER_NAMES,
    notices: Mapping[str, str] = NOTICES,
    min_coverage: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words` and `licences` columns, replacing existing columns with those names. Does not shuffle.

    `names` maps phrases to labels and `notices` maps labels to notice texts. Words are runs of letters
    and digits, with A-Z lowercased. Each finding contains its word offsets `start` and `end` (zero-based,
    end-exclusive), its `label`, the matched `name` (null for a notice) and the `coverage` of its template,
    which is at least `min_coverage`. Every occurrence of a name is reported, even inside a notice.

    Null and empty texts have zero words and no findings. Duplicate rows get the same result.
    """
    finding_schema = (
        "struct<start: long, end: long, label: string, name: string, coverage: double>"
    )
    scanner = _LicenceScanner(names, notices, min_coverage)
    return with_arrow_columns(
        docs,
        scanner.scan,
        f"n_words long, licences array<{finding_schema}>",
        to_utf8_bytes(text_col),
    )
