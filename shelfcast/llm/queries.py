"""Report queries that run the corpus operators with production settings on Parquet tables.

Each `*_SQL` constant is a brute-force DuckDB reference implementation of the query above it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.embeddings import near_duplicate_vectors
from shelfcast.llm.frames import read_table
from shelfcast.llm.jaccard import jaccard_join
from shelfcast.llm.license_templates import FAMILY_NAMES
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.lines import drop_repeated_lines
from shelfcast.llm.mixing import balance_corpus
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.pii.candidates import KINDS
from shelfcast.llm.pii.detector import find_pii, fit_pii_model
from shelfcast.llm.pii.examples import generate_synthetic_examples
from shelfcast.llm.search import build_index, search
from shelfcast.llm.substrings import remove_repeated_substrings
from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based spans."""
    pii_df = find_pii(
        read_table(spark, sf_dir, "documents"),
        fit_pii_model(generate_synthetic_examples()),
    )
    rule_spans = F.filter("pii_spans", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", formatted)

    return pii_df.select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of significant passages."""
    docs = read_table(spark, sf_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, sf_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_passages").cast("long").alias("n_passages"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence family match positions, labels and highest similarity."""
    family_matches = F.filter(
        "licenses", lambda match: match.template < len(FAMILY_NAMES)
    )

    def format_labels(matches: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(matches["label"])))

    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.similarity"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's link count and cluster at Jaccard >= 0.8 over five-word shingles."""
    return jaccard_join(read_table(spark, sf_dir, "documents"), n=5, threshold=0.8)


_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Connected components. Requires a `nodes` table and a `links` table with edges in both directions.
_LINKS_AND_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
linked AS (
    SELECT id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links,
           min(other) AS lowest
    FROM reached GROUP BY id
)"""

NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
grams AS (
    SELECT DISTINCT id, unnest([array_to_string(words[n:n + 4], ' ')
                                FOR n IN generate_series(1, greatest(len(words) - 4, 1))]) AS gram
    FROM nodes WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM grams),
links AS (
    SELECT a.id, b.id AS other FROM sized a JOIN sized b ON a.gram = b.gram AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),{_LINKS_AND_COMPONENTS}
SELECT id AS doc_id, n_links, lowest AS class_id, id = lowest AS kept FROM linked
"""


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of every 50th id, including self-matches."""
    docs = read_table(spark, sf_dir, "documents")
    queries = docs.filter(F.col("doc_id") % 50 == 0).select("doc_id", "text")
    return search(build_index(docs), queries.toDF("query_id", "text"), k=10)


SIMILAR_DOCUMENTS_SQL = rf"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
counts AS (SELECT doc_id, term, count(*)::DOUBLE AS n FROM words GROUP BY ALL),
postings AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS holders,
           (SELECT count(*) FROM documents) AS docs,
           sum(n) OVER (PARTITION BY doc_id) / sum(n) OVER () AS word_share
    FROM counts
),
scores AS (
    SELECT query.doc_id AS query_id, p.doc_id,
           sum(ceil(2 ** 32 * ln(1 + (docs - holders + 0.5) / (holders + 0.5))
                    * p.n * 2.2 / (p.n + 1.2 * (0.25 + 0.75 * word_share * docs)))
               / 2 ** 32) AS score
    FROM counts query JOIN postings p USING (term) WHERE query.doc_id % 50 = 0 GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INTEGER AS rank
FROM scores QUALIFY rank <= 10
"""


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label at cosine >= 0.93."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return near_duplicate_vectors(vectors, threshold=0.93, within="label")


EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.93
),{_LINKS_AND_COMPONENTS}
SELECT id AS vec_id, n_links, lowest AS component_id, id = lowest AS kept FROM linked
"""


def balanced_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document sampling probabilities and draws for a balanced mix of 60% of words."""
    return balance_corpus(read_table(spark, sf_dir, "documents"), token_share=0.6)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word passages found in earlier documents."""
    deduped_df = remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), window=13
    )
    digest = F.sha2(F.trim(F.regexp_replace("text", r"\s\s+|[\x09-\x0D]", " ")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
windows AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([array_to_string(words[n:n + 12], ' ')
                   FOR n IN generate_series(1, len(words) - 12)]) AS passage
    FROM split
),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document, or piece of a long one, in 2,048-token sequences."""
    return pack_documents(read_table(spark, sf_dir, "documents"), max_tokens=2048).drop(
        "ids"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing lines that occur in ten or more documents."""
    return drop_repeated_lines(
        read_table(spark, sf_dir, "documents"), min_documents=10
    ).select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


LINE_DEDUP_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWER}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
marked AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS cut FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (cut) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT cut), ''))
           AS kept_sha256
FROM marked GROUP BY doc_id
"""
