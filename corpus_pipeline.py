"""Five-stage pipeline that turns raw documents into training tokens. Each stage reads the previous one's output.

Every stage takes the Spark session, the documents and the source table directory, from which it may
read `labels` and `benchmark`. All but the last preserve their input columns. Documents with null or
empty text pass every filter and produce no tokens, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, get, length, lit, size

from pitchworks.functions.columns import quoted
from pitchworks.llm import (
    bpe,
    decontamination,
    near_duplicates,
    personal_data,
    toxicity,
)
from pitchworks.llm.queries import CUT_OFF, load_default_tokenizer, table
from pitchworks.session import build_session, scratch_folder, tidily
from pitchworks.sources.files import JsonRecordStore


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    labels = table(spark, sf_dir, "labels").select(
        "doc_id", col("toxic").alias("label")
    )
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(table(spark, sf_dir, "documents"), labels), CUT_OFF
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in passages that overlap the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders such as `[EMAIL]` and recompute `n_chars`."""
    redacted = personal_data.redact(docs, personal_data.fit_span_classifier(docs))
    return redacted.withColumn("n_chars", length("text").cast("long")).select(
        *map(quoted, docs.columns)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and `lossless` (whether the tokens decode to the original text)."""
    return bpe.round_trip(
        docs.select("doc_id", "text"), load_default_tokenizer()
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def _get_stage_records(spark: SparkSession, target: str) -> JsonRecordStore:
    return JsonRecordStore(spark, f"{target}/_stages")


def _result(spark: SparkSession, target: str, number: int) -> DataFrame:
    output_dir = _get_stage_records(spark, target).read(f"stage-{number}")["folder"]
    return spark.read.parquet(f"{target}/{output_dir}")


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet.

    Output is written under `target`, which defaults to a new directory in the cluster's shared scratch
    space. Rerunning with the same target resumes after the last completed stage, so use a new target if
    the source tables change. A stage's intermediate tables are removed as soon as its output is written.
    """
    target = target or scratch_folder(spark)
    stage_records = _get_stage_records(spark, target)
    last_completed = stage_records.last_number("stage", 0)
    if last_completed and stage_records.read("stage-1")["tables"] != sf_dir:
        raise ValueError(f"{target} holds a run over other tables than {sf_dir}")
    docs = table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, start=1):
        if number > last_completed:
            output_dir = f"{name}-{uuid.uuid4().hex}"
            with tidily(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{target}/{output_dir}", compression="zstd"
                )
            stage_records.add(
                f"stage-{number}", {"tables": sf_dir, "folder": output_dir}
            )
        docs = _result(spark, target, number)
    return docs


def get_document_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """Return each `doc_id` of the run in `target` with its `dropped_by` stage, or null if not dropped so far.

    Only ids are read. A duplicated id is listed once and counts as dropped when its last row is removed.
    """
    stage_records = _get_stage_records(spark, target)
    if not (last_completed := stage_records.last_number("stage")):
        raise FileNotFoundError(f"No stage has finished in {target}")
    source_df = table(spark, stage_records.read("stage-1")["tables"], "documents")
    stage_dfs = [
        source_df,
        *(_result(spark, target, number) for number in range(1, last_completed + 1)),
    ]
    id_dfs = (
        df.select("doc_id", lit(number).alias("passed"))
        for number, df in enumerate(stage_dfs)
    )
    stage_names = lit([name for name, _ in STAGES[:last_completed]])
    return (
        reduce(DataFrame.union, id_dfs)
        .groupBy("doc_id")
        .agg(get(stage_names, F.max("passed")).alias("dropped_by"))
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and show how many documents each stage dropped."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--target", required=True, help="the folder for the result of each stage"
    )
    args = parser.parse_args(arguments)
    spark = build_session()
    run(spark, args.tables, args.target)
    get_document_outcomes(spark, args.target).groupBy("dropped_by").count().orderBy(
        desc("count")
    ).show()


if __name__ == "__main__":
    main()
