"""Run one corpus operator on a Parquet table, and write its result to a new folder."""

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.embeddings import near_duplicate_vectors
from shelfcast.llm.jaccard import jaccard_join
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.lines import drop_repeated_lines
from shelfcast.llm.mixing import balance_corpus
from shelfcast.llm.packing import assemble_sequences, pack_documents
from shelfcast.llm.pii.detector import fit_pii_model, redact_pii
from shelfcast.llm.pii.examples import generate_synthetic_examples
from shelfcast.llm.search import build_index, search
from shelfcast.llm.substrings import remove_repeated_substrings
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity
from shelfcast.storage import files
from shelfcast.storage.scratch import scratch_scope


def _redact(docs: DataFrame, **options: float) -> DataFrame:
    return redact_pii(docs, fit_pii_model(generate_synthetic_examples(), **options))


def _score_toxicity(
    docs: DataFrame, labels: str, examples: str | None = None
) -> DataFrame:
    read = docs.sparkSession.read.parquet
    return score_toxicity(
        docs, fit_toxicity(read(examples) if examples else docs, read(labels))
    )


def _search(docs: DataFrame, queries: str, **options: int) -> DataFrame:
    queries_df = docs.sparkSession.read.parquet(queries)
    return search(build_index(docs), queries_df, **options)


def _pack(docs: DataFrame, **options: int | str) -> DataFrame:
    return assemble_sequences(pack_documents(docs, **options))


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser. Options map to operator parameters; omitted ones keep their defaults."""
    parser = argparse.ArgumentParser(
        prog="python -m shelfcast.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, operator: Callable[..., DataFrame], help_text: str
    ) -> Callable:
        subparser = commands.add_parser(
            name, help=help_text, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(operator=operator)
        return subparser.add_argument

    add_arg = add_command("redact", _redact, "replace personal data by placeholders")
    add_arg(
        "--precision", type=float, help="wanted of the spans beyond the strict rules"
    )

    add_arg = add_command(
        "toxicity", _score_toxicity, "score documents and find their toxic passages"
    )
    add_arg("--labels", required=True, help="table of doc_id and toxic")
    add_arg("--examples", help="the labelled documents, if they are not the input")

    add_arg = add_command("licenses", scan_licenses, "find licence names and notices")
    add_arg(
        "--min-similarity",
        type=float,
        help="share of a notice's words that must be there",
    )

    add_arg = add_command(
        "lines", drop_repeated_lines, "drop lines that many documents share"
    )
    add_arg("--min-documents", type=int, help="how many must share a line")
    add_arg(
        "--keep-first", action="store_true", help="leave each line's first occurrence"
    )

    add_arg = add_command(
        "passages", remove_repeated_substrings, "cut passages of earlier documents"
    )
    add_arg("--window", type=int, help="words in the shortest passage")

    add_arg = add_command("texts", jaccard_join, "group near-duplicate documents")
    add_arg("--threshold", type=float, help="least Jaccard similarity of a link")
    add_arg("--n", type=int, help="words in an n-gram")
    add_arg("--count-links", action=argparse.BooleanOptionalAction)

    add_arg = add_command(
        "vectors", near_duplicate_vectors, "group near-duplicate embeddings"
    )
    add_arg("--threshold", type=float, help="least cosine of a link")
    add_arg("--within", help="column that linked rows must agree in")
    add_arg("--count-links", action=argparse.BooleanOptionalAction)

    add_arg = add_command("search", _search, "find each query's best documents by BM25")
    add_arg("--queries", required=True, help="table of query_id and text")
    add_arg("--k", type=int, help="documents per query")

    add_arg = add_command(
        "mix", balance_corpus, "draw a sample that evens out the corpus"
    )
    add_arg("--token-share", type=float, help="share of all words to sample")
    add_arg("--n-topics", type=int, help="topics to cluster the texts into")

    add_arg = add_command("pack", _pack, "pack documents into training sequences")
    add_arg("--tokenizer-path", help="JSON file of the tokenizers library")
    add_arg("--max-tokens", type=int, help="length of a sequence")
    add_arg("--end-id", type=int, help="token that follows each document")
    return parser


def main(argv: list[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    operator, source, output = (
        options.pop(name) for name in ("operator", "input", "output")
    )
    spark = SparkSession.builder.appName("shelfcast-corpus").getOrCreate()
    # Fail fast: most operators run eagerly, and Spark only rejects an existing path at write time.
    if files.exists(spark, output):
        parser.error(f"{output} exists already")
    with scratch_scope():
        operator(spark.read.parquet(source), **options).write.parquet(output)
    output_df = spark.read.parquet(output)
    print(
        json.dumps(
            {"output": output, "rows": output_df.count(), "columns": output_df.columns}
        )
    )
