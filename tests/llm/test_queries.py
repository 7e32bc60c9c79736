"""Tests for the corpus queries and pipeline on the sample tables."""

from __future__ import annotations

import html
import re
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, raise_error

import corpus_pipeline
from pitchworks.llm import queries, queries_sql
from pitchworks.llm.licence_texts import FAMILY_NAMES
from pitchworks.session import stored
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_values,
    reference_tokenize,
    generate_text,
)


@pytest.fixture(scope="module")
def sample(folders) -> str:
    return folders["sample"]


@pytest.fixture(scope="module")
def texts(spark, sample) -> list[str]:
    return collect_ordered_values(queries.table(spark, sample, "documents"), "text")


@pytest.mark.parametrize("name", ["near_duplicates", "benchmark_contamination"])
def test_query_matches_reference_sql(spark, sample, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample),
        getattr(queries_sql, name.upper()),
        sample,
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_both_classes(spark, sample, query, label):
    labelled_df = (
        query(spark, sample)
        .filter("held_out")
        .join(queries.table(spark, sample, "labels"), "doc_id")
    )
    positive_rates = dict(labelled_df.groupBy(label).agg(avg("predicted")).collect())
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.9


def test_page_texts_extracts_article_text(spark, sample):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (row.page_id, extract_article(row.html))
        for row in queries.table(spark, sample, "pages").collect()
    ]
    assert_rows_equal(
        queries.page_texts(spark, sample).select("page_id", "text"), expected
    )


def test_nearest_embeddings_recall(spark, sample):
    rows = queries.table(spark, sample, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    expected = {
        (query_id, int(vec_id))
        for query_id in range(0, len(vectors), 100)
        for vec_id in np.linalg.norm(vectors - vectors[query_id], axis=1).argsort()[
            1:11
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, sample).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_repeated_passages_removes_all_bytes_of_exact_duplicates(spark, sample, texts):
    rows = queries.repeated_passages(spark, sample).orderBy("doc_id").collect()
    for row, data in zip(rows, map(str.encode, texts), strict=True):
        if len(data) < 400:
            assert row[1:] == (len(data), 0, 0, sha256(data).hexdigest())
        elif texts.count(data.decode()) > 1:
            assert row[1:] == (len(data), len(data), 1, sha256().hexdigest())


def test_base_licence_mentions_match_regex_scan(spark, sample, texts):
    rows = queries.licence_mentions(spark, sample).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        normalised = f" {b' '.join(reference_tokenize(text)).decode()} "
        labels_by_position = {
            normalised.count(" ", 0, match.start()): label
            for name, label in FAMILY_NAMES.items()
            for match in re.finditer(f" (?={name} )", normalised)
        }
        labels = sorted(set(labels_by_position.values()))
        assert row[2:6] == (
            len(labels_by_position),
            min(labels_by_position, default=None),
            max(labels_by_position, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


def test_personal_data_digest_covers_base_kinds(spark, sample, texts):
    rows = queries.personal_data_spans(spark, sample).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        base_spans = row.spans.split(",")[
            : row.n_email + row.n_ip + row.n_card + row.n_phone
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert row.n_email == text.count("@") and (
            re.search(r"[\d@]", text) or not row.spans
        )


def test_tokens_decode_to_original_texts(spark, sample, texts):
    digests = collect_ordered_values(
        queries.token_digests(spark, sample), "decoded_sha256"
    )
    assert digests == [sha256(text.encode()).hexdigest() for text in texts]


def test_each_stage_applies_and_preserves_clean_and_edge_case_rows(spark, sample):
    # The insults and the email address are synthetic test data.
    test_texts = [
        f"{generate_text(1, 40)} stupid worthless idiot",
        generate_text(2, 200),
        generate_text(2, 199),
        queries.table(spark, sample, "benchmark").first().text,
        "write to jo@mail.example.com",
    ]
    ids = [*range(len(test_texts) + len(EDGE_CASE_TEXTS)), 1]
    docs = documents(
        spark, [*test_texts, *EDGE_CASE_TEXTS, test_texts[1]], ids
    ).withColumn("n_chars", lit(None).cast("long"))
    expected_dtypes = docs.dtypes
    remaining_ids = sorted(ids)
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, [[0], [1, 2], [3], []]):
        docs = stored(stage(spark, docs, sample))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            docs.dtypes == expected_dtypes
            and collect_ordered_values(docs, "doc_id") == remaining_ids
        )
    assert collect_ordered_values(docs, "text") == [
        test_texts[1],
        "write to [EMAIL]",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_ordered_values(docs, "n_chars")[1:3] == [16, None]
    assert collect_ordered_values(
        corpus_pipeline.tokenize(spark, docs, sample), "lossless"
    ) == [True] * len(remaining_ids)


def test_pipeline_runs_end_to_end_on_sample_and_empty_tables(
    spark, sample, texts, tmp_path
):
    tokens_df = corpus_pipeline.run(spark, sample)
    assert (
        0.6 * len(texts)
        < tokens_df.filter("lossless").count()
        == tokens_df.count()
        < 0.9 * len(texts)
    )
    for name in ("documents", "labels", "benchmark"):
        queries.table(spark, sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_outcomes_report_the_stage_that_dropped_each_document(
    spark, sample, texts, tmp_path, monkeypatch
):
    def make_drop_stage(doc_id: int):
        return lambda spark, docs, sf_dir: docs.filter(col("doc_id") != doc_id)

    with pytest.raises(FileNotFoundError):
        corpus_pipeline.get_document_outcomes(spark, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(3)), ("second", make_drop_stage(5))],
    )
    corpus_pipeline.run(spark, sample, str(tmp_path))
    outcomes_df = corpus_pipeline.get_document_outcomes(spark, str(tmp_path))
    assert outcomes_df.count() == len(texts)
    assert_rows_equal(outcomes_df.dropna(), [(3, "first"), (5, "second")])


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, sample, texts, tmp_path, monkeypatch
):
    intermediate_files = []

    def materialise_stage(spark, docs, sf_dir):
        materialised_df = stored(docs)
        intermediate_files.append(materialised_df.inputFiles()[0])
        return materialised_df

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", raise_error(lit("stopped")).cast("string"))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", materialise_stage), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, sample, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", materialise_stage)],
    )
    assert (
        collect_ordered_values(
            corpus_pipeline.run(spark, sample, str(tmp_path)), "text"
        )
        == texts
    )
    assert [Path.from_uri(file).exists() for file in intermediate_files] == [
        False,
        False,
    ]
    with pytest.raises(ValueError, match="other tables"):
        corpus_pipeline.run(spark, "elsewhere", str(tmp_path))
