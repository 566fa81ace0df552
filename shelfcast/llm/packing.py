"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Token ids are materialized once. A global best-fit decreasing plan is computed from the histogram of
piece lengths. Piece keys and lengths are then sorted in shards of bounded size, and each piece's
placement is looked up by its rank, so the result is independent of the sharding.
"""

import math
import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.best_fit import plan_packing
from shelfcast.llm.frames import select_id_and_text, with_rank
from shelfcast.llm.text import iter_chunks
from shelfcast.llm.tokens import Encoder
from shelfcast.storage.scratch import materialize

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
)
_PLACEMENT_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"


def _tokenize_and_split(
    vocabulary: Broadcast,
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder here keeps its word cache.
    if "encoder" not in vocabulary.value:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        vocabulary.value["encoder"] = Encoder(vocabulary.value["definition"])
    for docs in iter_chunks(batches):
        token_ids, offsets = vocabulary.value["encoder"].encode(docs["text"])
        token_ids, n_tokens = (
            np.insert(token_ids, offsets[1:], end_id),
            np.diff(offsets) + 1,
        )
        n_pieces = -(-n_tokens // max_tokens)
        piece_indices = arrays.concat_ranges(0, n_pieces)
        lengths = np.minimum(
            np.repeat(n_tokens, n_pieces) - piece_indices * max_tokens, max_tokens
        )
        piece_offsets = arrays.sizes_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": np.repeat(docs["doc_id"].to_numpy(), n_pieces),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_tokens,
                "length": lengths,
                "ids": arrays.to_binary_array(piece_offsets, token_ids),
                "ids_crc32": [
                    zlib.crc32(token_ids[start:end])
                    for start, end in pairwise(piece_offsets)
                ],
            }
        )


def place_pieces(pieces: DataFrame, max_tokens: int, shard_pieces: int) -> DataFrame:
    """Add `sequence_id` and `offset` to a DataFrame with `doc_id`, `piece` and `length` columns."""
    length_counts = dict(pieces.groupBy("length").count().collect())
    plan = plan_packing(length_counts, max_tokens)

    def lookup_placements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                batch["doc_id"],
                batch["piece"],
                *plan.place(batch["rank"].to_numpy()),
            ]
            yield pa.record_batch(columns, ["doc_id", "piece", "sequence_id", "offset"])

    n_shards = max(1, math.ceil(sum(length_counts.values()) / shard_pieces))
    lengths = pieces.select("doc_id", "piece", "length")
    ranked = with_rank(lengths, F.desc("length"), "doc_id", "piece", n_ranges=n_shards)
    placements = ranked.mapInArrow(lookup_placements, _PLACEMENT_SCHEMA)
    return pieces.join(placements, ["doc_id", "piece"])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 2048,
    end_id: int = 0,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Bin-pack documents, each terminated by `end_id`, into sequences of at most `max_tokens`.

    Only documents over the limit are split, into full-length pieces and a remainder. Null or empty
    text yields just `end_id`. Pieces of equal length are placed in id order. `tokenizer_path` is
    read only on the driver, and defaults to `DEFAULT_VOCABULARY` under `$TOKENIZER_DIR`.

    Returns one row per piece: `doc_id`, the `piece` index, `start` in the document, `length`, `ids`
    as little-endian 32-bit integers, their checksum `ids_crc32`, `sequence_id` and `offset` in the
    sequence. Invalid and duplicate rows follow the package-level conventions.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )
    tokenize = partial(_tokenize_and_split, vocabulary, max_tokens, end_id)
    pieces = materialize(select_id_and_text(docs).mapInArrow(tokenize, _PIECE_SCHEMA))
    return place_pieces(pieces, max_tokens, shard_pieces)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus `doc_ids` and `offsets` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
