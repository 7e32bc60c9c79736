"""Queries that run each corpus operator on a directory of tables and summarise its output as counts and digests."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    log2,
    sha2,
    size,
    transform,
    when,
)

from pitchworks.llm import (
    bpe,
    decontamination,
    neighbours,
    personal_data,
    quality,
    toxicity,
)
from pitchworks.llm.extraction import extract_main_text
from pitchworks.llm.labellers import PII_KINDS
from pitchworks.llm.licence_texts import FAMILY_NAMES
from pitchworks.llm.licences import scan_licences
from pitchworks.llm.near_duplicates import cluster_near_duplicates
from pitchworks.llm.repeats import remove_repeated_substrings

# Decision threshold: classifiers predict 1 at or above this score.
CUT_OFF = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the 50,000-token byte-level BPE tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return bpe.Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _load_training_labels(
    spark: SparkSession, folder: str, column: str, held_out: Column
) -> DataFrame:
    return (
        table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", col(column).alias("label"))
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= CUT_OFF).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _format_array(
    values: Column | str, formatter: Callable[[Column], Column]
) -> Column:
    return array_join(transform(values, formatter), ",")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a fifth of the labels.

    The only metadata feature is the base-2 order of magnitude of `n_chars`.
    """
    docs = table(spark, sf_dir, "documents").withColumn(
        "size_class", floor(log2("n_chars"))
    )
    held_out = _in_fold(0, 5)
    model = quality.fit_quality(
        docs, _load_training_labels(spark, sf_dir, "quality", held_out), ["size_class"]
    )
    return _select_predictions(quality.score_quality(docs, model), held_out)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and the id of the page it was diffed against."""
    extracted_df = extract_main_text(table(spark, sf_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding itself."""
    vectors = table(spark, sf_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter(col("vec_id") % 100 == 0)
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return cluster_near_duplicates(table(spark, sf_dir, "documents"), threshold=0.85)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise what is removed from each document when all repeated 400-byte substrings are dropped."""
    return remove_repeated_substrings(
        table(spark, sf_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def licence_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the licences that each document names or quotes.

    The base columns cover name matches for the four main licence families. `score` is 0 with no finding,
    0.5 for a name-only match, and rises to 1 with the fraction of a notice that is quoted.
    """

    def format_labels(findings: Column | str) -> Column:
        return array_join(
            array_sort(
                array_distinct(transform(findings, lambda finding: finding["label"]))
            ),
            ",",
        )

    def score_finding(finding: Column) -> Column:
        return when(finding["name"].isNull(), (1 + finding["coverage"]) / 2).otherwise(
            0.5
        )

    base_findings = F.filter(
        "licences", lambda finding: finding["name"].isin(*FAMILY_NAMES)
    )
    scanned_df = scan_licences(table(spark, sf_dir, "documents")).withColumn(
        "base", base_findings
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licences").alias("labels"),
        coalesce(array_max(transform("licences", score_finding)), lit(0.0)).alias(
            "score"
        ),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans. The base digest covers the kinds that are always reported."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("personal_spans", lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    docs = table(spark, sf_dir, "documents")
    base_kinds = [kind.name for kind in PII_KINDS if kind.certain]
    return personal_data.find_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_array(filter_by_kind(*base_kinds), format_span), 256).alias(
            "base_sha256"
        ),
        _format_array("personal_spans", format_span).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a quarter of the labels."""
    docs = table(spark, sf_dir, "documents")
    held_out = _in_fold(2, 4)
    model = toxicity.fit_toxicity(
        docs, _load_training_labels(spark, sf_dir, "toxic", held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return bpe.round_trip(
        table(spark, sf_dir, "documents"), load_default_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 13-grams and the benchmark items matched."""
    docs, benchmark = (
        table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )
