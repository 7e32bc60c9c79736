"""Tests for licence detection and its suffix automaton, which is checked against brute force."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from pitchworks.llm.licence_texts import NOTICES
from pitchworks.llm.licences import SuffixAutomaton, scan_licences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_values,
    reference_tokenize,
    generate_text,
)

TOKENS = st.text("abc", max_size=15).map(str.encode)


@given(templates=st.lists(TOKENS, min_size=1, max_size=4), stream=TOKENS)
def test_matching_statistics_and_end_positions_match_brute_force(templates, stream):
    automaton = SuffixAutomaton(templates)
    for end, (state, length) in enumerate(
        automaton.matching_statistics(stream), start=1
    ):
        assert length == max(
            size
            for size in range(end + 1)
            if any(stream[end - size : end] in t for t in templates)
        )
        expected_positions = [
            (template_index, position)
            for template_index, template in enumerate(templates)
            for position in range(1, len(template) + 1)
            if length and template[:position].endswith(stream[end - length : end])
        ]
        assert sorted(automaton.endings[state]) == expected_positions


def test_finds_all_occurrences_of_licence_names(spark):
    texts = [
        "The MIT\nLicense; cc cc-BY-nc, submit license, mit license",
        "apache",
        "license",
        *EDGE_CASE_TEXTS,
    ]
    scanned_df = scan_licences(documents(spark, [*texts, texts[0]]))
    matches = [
        [(match.start, match.label) for match in row]
        for row in collect_ordered_values(scanned_df, "licences")
    ]
    assert (
        matches[0]
        == matches[-1]
        == [(1, "mit"), (4, "cc-by"), (4, "cc-by-nc"), (9, "mit")]
    )
    assert not any(matches[1:-1])
    assert collect_ordered_values(scanned_df, "n_words")[:-1] == [
        len(reference_tokenize(text)) for text in texts
    ]
    assert scan_licences(documents(spark, [])).isEmpty()


def test_distinguishes_notices_and_tolerates_edits(spark):
    edited = (
        NOTICES["mit"]
        .replace("free of charge", "at no cost at all")
        .replace("merge, publish,", "")
    )
    texts = [
        *(
            f"{generate_text(1, 10)} {notice} {generate_text(2, 10)}"
            for notice in NOTICES.values()
        ),
        edited * 2,
        edited[:90],
    ]
    matches = collect_ordered_values(scan_licences(documents(spark, texts)), "licences")
    assert [(match.start, match.name) for match in matches[0] if match.name] == [
        (13, "apache license")
    ]
    notice_matches = [[match for match in row if not match.name] for row in matches]
    for (label, notice), spans in zip(NOTICES.items(), notice_matches):
        assert [tuple(span) for span in spans] == [
            (10, 10 + len(reference_tokenize(notice)), label, None, 1.0)
        ]
    assert [
        (match.label, 0.8 < match.coverage < 1) for match in notice_matches[-2]
    ] == [("mit", True)] * 2
    assert notice_matches[-1] == []
