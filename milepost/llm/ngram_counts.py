"""Distributed n-gram counting, with corpus-wide counts joined back to every occurrence.

The count table grows with the corpus, so it is neither broadcast nor collected. Documents are packed into
blocks. Each block pre-aggregates its n-grams and hash-partitions the distinct ones into buckets; each bucket
sums the partial counts and responds to every block in request order. An n-gram is therefore shuffled once per
block regardless of its frequency, and the responses do not need to carry n-gram keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    ragged_indices,
    from_binary_array,
    lengths_to_offsets,
    reduce_each,
    run_offsets,
    argsort_hashes,
    to_binary_array,
)
from milepost.llm.frames import ARROW_BATCH_BYTES, sanitized_text
from milepost.llm.words import tokenize_whitespace, hash_trailing_ngrams
from milepost.operators.joins import union_all
from milepost.sources.scratch import Store

END_OF_TEXT = 0
TOKENS_PER_BUCKET = 1_000_000

BLOCK_SCHEMA = "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, vocabulary binary, codes binary"
REQUEST_SCHEMA = "block bigint, bucket bigint, ngrams binary, counts binary"
RESPONSE_SCHEMA = "block bigint, bucket bigint, counts binary, known_ngrams bigint"


@dataclass(frozen=True)
class TokenBlock:
    """A batch of documents as token hashes: each document's ASCII-lowercased words followed by an end token."""

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def from_row(cls, batch: pa.Table | pa.RecordBatch, row_index: int) -> TokenBlock:
        vocabulary = np.frombuffer(
            batch["vocabulary"][row_index].as_buffer(), np.uint64
        )
        codes = _decode_varints(
            np.frombuffer(batch["codes"][row_index].as_buffer(), np.uint8)
        )
        training, lengths = (
            batch[name][row_index].values.to_numpy(zero_copy_only=False)
            for name in ("training", "lengths")
        )
        return cls(
            batch["doc_ids"][row_index].values, training, lengths, vocabulary[codes]
        )

    @cached_property
    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Each token's document index and position within that document."""
        return ragged_indices(self.lengths)

    def sorted_ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of the n-grams ending at each token, and the corresponding token indices."""
        ngrams = hash_trailing_ngrams(self.tokens, self.positions[1], width)
        sort_indices = argsort_hashes(ngrams)
        return ngrams[sort_indices], sort_indices


@dataclass(frozen=True)
class NgramCounts:
    """Materialized token blocks, their count responses, and the training set totals."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    documents: int
    tokens: int
    vocabulary: int

    def map_blocks(
        self, func: Callable, schema: str, *, leave_own_out: bool = False
    ) -> DataFrame:
        """Apply `func(block, counts)` to each block and concatenate the resulting tables.

        `counts[n - 1][i]` is the training set count of the n-gram ending at token i. With
        `leave_own_out`, occurrences in the token's own document are excluded.
        """
        widths = range(1, self.order + 1)

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            block = TokenBlock.from_row(block_table, 0)
            return func(
                block,
                [
                    _lookup_token_counts(block, responses, width, leave_own_out)
                    for width in widths
                ],
            )

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def count_ngrams(
    documents: DataFrame, training: Column, order: int, store: Store
) -> NgramCounts:
    """Count all n-grams of up to `order` tokens in the documents for which `training` is true."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(training, F.lit(False)).alias("training"),
        sanitized_text().alias("text"),
    )
    blocks = store(
        texts.mapInArrow(_pack_blocks, BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    totals = blocks.selectExpr("inline(arrays_zip(training, lengths))").selectExpr(
        "count_if(training)", "sum(if(training, lengths, 0))", "sum(lengths)"
    )
    training_documents, training_tokens, total_tokens = (
        total or 0 for total in totals.collect()[0]
    )
    num_buckets = max(
        total_tokens // TOKENS_PER_BUCKET,
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    responses_by_width = []
    for width in range(1, order + 1):
        requests = blocks.mapInArrow(
            partial(_build_count_requests, width=width, buckets=num_buckets),
            REQUEST_SCHEMA,
        )
        responses = requests.groupBy("bucket").applyInArrow(
            _build_count_responses, RESPONSE_SCHEMA
        )
        responses_by_width.append(store(responses).withColumn("width", F.lit(width)))
    vocabulary_size = (
        responses_by_width[0].agg(F.sum("known_ngrams")).collect()[0][0] or 0
    )
    return NgramCounts(
        blocks,
        union_all(responses_by_width),
        order,
        training_documents,
        training_tokens,
        vocabulary_size,
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        block_offsets = run_offsets(byte_offsets // ARROW_BATCH_BYTES)
        for start, stop in zip(block_offsets, block_offsets[1:]):
            yield _pack_block(batch[start:stop])


def _pack_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Pack documents into one row of dictionary-encoded tokens, giving frequent tokens the shortest varint codes."""
    words = tokenize_whitespace(pc.ascii_lower(documents["text"]))
    tokens = pa.array(
        np.insert(words.hashes, words.offsets[1:], END_OF_TEXT)
    ).dictionary_encode()
    codes = tokens.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(codes))
    list_columns = {
        "doc_ids": documents["doc_id"],
        "training": documents["training"],
        "lengths": pa.array(words.counts + 1),
    }
    return pa.record_batch(
        {
            **{
                name: pa.ListArray.from_arrays([0, len(documents)], values)
                for name, values in list_columns.items()
            },
            "vocabulary": [tokens.dictionary.to_numpy()[by_frequency].tobytes()],
            "codes": [_encode_varints(np.argsort(by_frequency)[codes])[0].tobytes()],
        }
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            block = TokenBlock.from_row(batch, row_index)
            ngrams, sort_indices = block.sorted_ngrams(width)
            runs = run_offsets(ngrams)
            distinct_ngrams = ngrams[runs[:-1]]
            in_training = np.repeat(block.training, block.lengths)[sort_indices]
            encoded_counts, count_offsets = _encode_varints(
                np.diff(lengths_to_offsets(in_training)[runs])
            )
            bucket_ids = ((distinct_ngrams >> 32) * np.uint64(buckets) >> 32).view(
                np.int64
            )
            bucket_offsets = run_offsets(bucket_ids)
            yield pa.record_batch(
                {
                    "block": pa.repeat(
                        batch["block"][row_index], len(bucket_offsets) - 1
                    ),
                    "bucket": bucket_ids[bucket_offsets[:-1]],
                    "ngrams": to_binary_array(
                        distinct_ngrams, bucket_offsets * distinct_ngrams.itemsize
                    ),
                    "counts": to_binary_array(
                        encoded_counts, count_offsets[bucket_offsets]
                    ),
                }
            )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Return the total count of each requested n-gram.

    `known_ngrams` counts each n-gram seen in training once, in the first request that contains it.
    """
    data, byte_offsets = from_binary_array(requests["ngrams"])
    ngrams = data.view(np.uint64)
    offsets = byte_offsets // ngrams.itemsize
    sort_indices = argsort_hashes(ngrams)
    runs = run_offsets(ngrams[sort_indices])
    totals = np.diff(
        lengths_to_offsets(
            _decode_varints(from_binary_array(requests["counts"])[0])[sort_indices]
        )[runs]
    )

    response_counts = np.empty(len(ngrams), np.int64)
    known_flags = np.zeros(len(ngrams), np.int64)
    response_counts[sort_indices] = np.repeat(totals, np.diff(runs))
    known_flags[sort_indices[runs[:-1]]] = totals > 0
    encoded_counts, count_offsets = _encode_varints(response_counts)
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "counts": to_binary_array(encoded_counts, count_offsets[offsets]),
            "known_ngrams": reduce_each(np.add, known_flags, offsets),
        }
    )


def _lookup_token_counts(
    block: TokenBlock, responses: pa.Table, width: int, leave_own_out: bool
) -> np.ndarray:
    responses = responses.filter(pc.equal(responses["width"], width)).sort_by("bucket")
    ngrams, sort_indices = block.sorted_ngrams(width)
    sorted_counts = np.repeat(
        _decode_varints(from_binary_array(responses["counts"])[0]),
        np.diff(run_offsets(ngrams)),
    )
    if leave_own_out:
        doc_indices = block.positions[0][sort_indices]
        in_doc_counts = np.diff(run_offsets(ngrams, doc_indices))
        sorted_counts -= (
            np.repeat(in_doc_counts, in_doc_counts) * block.training[doc_indices]
        )
    counts = np.empty_like(sorted_counts)
    counts[sort_indices] = sorted_counts
    return counts


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as varints, returning the bytes and each value's offset.

    Each byte holds seven bits, with the continuation (high) bit set on all but a value's last byte.
    """
    byte_lengths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions, continuation_bit = offsets[1:] - 1, 0
    while len(values):
        data[positions] = values & 0x7F | continuation_bit
        pending = np.flatnonzero(values > 0x7F)
        values = values[pending] >> 7
        positions = positions[pending] - 1
        continuation_bit = 0x80
    return data, offsets


def _decode_varints(data: np.ndarray) -> np.ndarray:
    end_positions = np.flatnonzero(data < 0x80)
    values = data[end_positions].astype(np.int64)
    pending = np.flatnonzero(data[end_positions - 1] >= 0x80)
    offset_from_end = 1
    while len(pending):
        positions = end_positions[pending] - offset_from_end
        values[pending] |= (data[positions] & 0x7F).astype(
            np.int64
        ) << 7 * offset_from_end
        pending = pending[data[positions - 1] >= 0x80]
        offset_from_end = offset_from_end + 1
    return values
