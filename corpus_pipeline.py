"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains the Parquet tables `documents` and `labels`. Each stage's output is
written to the shared checkpoint directory and read back by the next, so losing an executor
recomputes at most part of one stage. With `--work FOLDER` the outputs are stored there instead, and
an interrupted run resumes after its last completed stage. The job prints each stage's row count.

Every stage drops rows with a null id, deduplicates by id, treats null text as empty, and returns
empty output for empty input. All stages except the last return only `DOCUMENT_COLUMNS`.
"""

import argparse
import json
from collections.abc import Callable
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.frames import join_side_table, deduplicate_by_id, read_table
from shelfcast.llm.jaccard import jaccard_join
from shelfcast.llm.lines import drop_repeated_lines
from shelfcast.llm.mixing import balance_corpus
from shelfcast.llm.packing import assemble_sequences, pack_documents
from shelfcast.llm.queries import toxicity_model
from shelfcast.llm.toxicity import score_toxicity
from shelfcast.storage import files
from shelfcast.storage.scratch import create_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Every task holds several off-heap copies of an Arrow batch, so Spark's 64 MB default is too large.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Wrap a stage to use small Arrow batches, unless the session already sets a batch size."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_SIZE))
        return stage(spark, docs, sf_dir)

    return wrapper


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    filtered_df = join_side_table(
        deduplicate_by_id(docs), rejected_df.select("doc_id"), how="left_anti"
    )
    return filtered_df.select(DOCUMENT_COLUMNS)


@_with_small_arrow_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with toxicity below 0.5, using a model trained on the labels in `sf_dir`."""
    scored_df = score_toxicity(docs, toxicity_model(spark, sf_dir))
    return scored_df.filter(F.col("toxicity") < 0.5).select(DOCUMENT_COLUMNS)


@_with_small_arrow_batches
def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents this leaves blank.

    Each line's first occurrence is kept, so heavily duplicated text is not lost entirely.
    """
    cleaned_df = drop_repeated_lines(docs, min_documents=10, keep_first=True)
    should_keep = (F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S")
    filtered_df = cleaned_df.filter(should_keep).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return filtered_df.select(DOCUMENT_COLUMNS)


@_with_small_arrow_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Documents with no words are all kept."""
    clusters_df = jaccard_join(docs, n=5, threshold=0.8, count_links=False)
    return _drop_rejected(docs, clusters_df.filter(~F.col("kept")))


@_with_small_arrow_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the words, upweighting rare sources, languages and topics (including null)."""
    return _drop_rejected(
        docs, balance_corpus(docs, token_share=0.6).filter(~F.col("sampled"))
    )


@_with_small_arrow_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in 2,048-token sequences."""
    return pack_documents(docs, max_tokens=2048)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def _load_or_run_stage(
    stage: Stage, docs: DataFrame, sf_dir: str, folder: str
) -> DataFrame:
    """Read a stage's checkpoint from `folder`, running the stage first if there is none.

    A marker file records the successful attempt. Intermediate tables are deleted immediately.
    """
    spark = docs.sparkSession
    marker_path = f"{folder}/_finished"
    if not files.exists(spark, marker_path):
        attempt_id = uuid4().hex
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{attempt_id}")
        files.publish_text(spark, marker_path, attempt_id)
    return spark.read.parquet(f"{folder}/{files.read_text(spark, marker_path)}")


def _checkpoint_dir_for_inputs(spark: SparkSession, sf_dir: str, work: str) -> str:
    input_paths = (f"{sf_dir}/{name}.parquet" for name in ("documents", "labels"))
    return f"{work}/inputs_{'_'.join(files.fingerprint(spark, path) for path in input_paths)}"


def run_stages(
    spark: SparkSession, sf_dir: str, work: str | None = None
) -> dict[str, DataFrame]:
    """Run the stages in order on the documents in `sf_dir`, and return the results by stage name.

    Stages already checkpointed in the shared directory `work` are skipped, unless an input file
    has changed. Use a new directory after changing a stage or the tokenizer.
    """
    folder = (
        _checkpoint_dir_for_inputs(spark, sf_dir, work)
        if work
        else create_scratch_folder(spark)
    )
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        docs = results[name] = _load_or_run_stage(
            stage, docs, sf_dir, f"{folder}/{name}"
        )
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks."""
    *_, chunks_df = run_stages(spark, sf_dir).values()
    return chunks_df


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    parser.add_argument(
        "--work", help="shared folder that keeps each stage's result, to resume"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    results = run_stages(spark, args.input, args.work)
    *_, chunks_df = results.values()
    assemble_sequences(chunks_df).write.parquet(args.output)

    tables = {"documents": read_table(spark, args.input, "documents"), **results}
    tables["sequences"] = spark.read.parquet(args.output)
    print(json.dumps({name: df.count() for name, df in tables.items()}))


if __name__ == "__main__":
    main()
