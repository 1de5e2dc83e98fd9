"""Detect benchmark items in a corpus with greedy string tiling, even if their sentences were reordered.

1. Every n-gram of `min_match` words in an item is a seed. A Bloom filter of the seeds, bounded in size
   regardless of the benchmark, lets a single scan reduce each document to its candidate seed hits.
2. Documents and items are joined on shared seeds. An item's most frequent seeds are dropped as long as they
   alone could not reach the coverage threshold, so common phrases generate no pairs and no overlap is missed.
3. Each pair is tiled only on the words covered by shared seeds, since tiles cannot contain other words. A page
   that quotes a whole benchmark is therefore not copied per item, and its pairs are distributed across all tasks.
4. The document is contaminated if the tiles cover at least `min_coverage` of the item's words.

Words are lowercased alphanumeric sequences. Null text is treated as empty, and a document or item with fewer
than `min_match` words matches nothing. Each row is evaluated on its own text, so null and duplicate ids are
safe. Items are deduplicated by text, keeping the lowest `item_id`. An empty benchmark yields no matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.arrays import from_list_array, to_list_array
from milepost.llm.frames import (
    document_key,
    join_by_key,
    flatten_struct,
    temp_column_name,
    with_text_columns,
    workspace,
)
from milepost.llm.tiling import greedy_string_tiling
from milepost.llm.words import tokenize_alphanumeric
from milepost.operators.joins import null_safe_semi_join
from milepost.operators.layout import broadcast_if_small
from milepost.sources.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# The Bloom filter has one 64-bit cell per seed, up to 32 MB. Overfilling it only raises the false positive rate.
MAX_FILTER_CELLS = 1 << 22
# A seed's low bits select its cell, and the six bits at each of these offsets select a bit to set in that cell.
FILTER_BIT_SHIFTS = (34, 40, 46, 52, 58)
# Placeholder for words omitted from an excerpt. It never matches a word.
GAP_TOKEN = 0

TILE_TYPE = pa.struct(
    {name: pa.int32() for name in ("start", "end", "item_word", "words")}
)
OVERLAP_SCHEMA = pa.schema(
    {
        "key": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(TILE_TYPE),
    }
)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return one row per (document, item) pair whose coverage is at least `min_coverage`.

    The columns are the document's `key`, `item_id`, `coverage` and the `tiles`, longest first. Each tile has
    `start` and `end` code point offsets in the document, its first `item_word` and its length in `words`.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    with workspace(documents.sparkSession, "tiling") as store:
        items = store(_encode_benchmark_items(benchmark, min_match))
        seed_hits = store(
            _find_seed_hits(documents, _build_seed_bloom_filter(items), min_match)
        )
        doc_seeds = seed_hits.select("key", _explode_seeds())
        probes = store(_select_probe_seeds(items, doc_seeds, min_match, min_coverage))
        candidate_pairs = store(
            doc_seeds.join(broadcast_if_small(probes), "seed")
            .select("key", "item")
            .distinct()
        )
        items = broadcast_if_small(items)
        matched = _collect_shared_seeds(candidate_pairs, items, seed_hits).join(
            items, "item"
        )
        tiled = matched.mapInArrow(
            partial(_compute_tilings, min_match=min_match),
            from_arrow_schema(OVERLAP_SCHEMA),
        )
        return materialize(tiled.where(F.col("coverage") >= min_coverage), "overlaps")


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Add `contaminated` and `n_items`, plus the `coverage`, `item_id` and `tiles` of the highest-coverage item.

    Ties go to the lowest id. Clean documents have coverage 0 and a null item. Columns with these names are replaced.
    """
    best_match = F.min_by(
        F.struct("coverage", "item_id", "tiles"),
        F.struct(-F.col("coverage"), "item_id", "tiles"),
    )
    overlaps = find_overlaps(documents, benchmark, **thresholds)
    findings = overlaps.groupBy("key").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    temp_col = temp_column_name()
    findings = materialize(
        findings.select("key", F.struct("n_items", "best.*").alias(temp_col)),
        "findings",
    )
    flagged = flatten_struct(join_by_key(documents, findings, "left"), temp_col)
    zero_filled = {
        column: F.coalesce(column, F.lit(0)) for column in ("n_items", "coverage")
    }
    return flagged.withColumns(
        {**zero_filled, "contaminated": F.col("n_items").isNotNull()}
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop documents that reach the coverage threshold for any benchmark item, leaving the columns unchanged."""
    return join_by_key(
        documents,
        find_overlaps(documents, benchmark, **thresholds).select("key"),
        "left_anti",
    )


def _encode_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def encode(texts: pa.Array) -> dict:
        words = tokenize_alphanumeric(texts)
        seeds, last_word_indices = words.ngrams(min_match)
        return {
            "item_words": to_list_array(words.hashes, words.offsets),
            "seeds": to_list_array(
                seeds, np.searchsorted(last_word_indices, words.offsets)
            ),
        }

    deduplicated = benchmark.groupBy("text").agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    encoded = with_text_columns(
        deduplicated, encode, "item_words array<bigint>, seeds array<bigint>"
    )
    return encoded.select(
        F.monotonically_increasing_id().alias("item"), "item_id", "item_words", "seeds"
    )


def _build_seed_bloom_filter(items: DataFrame) -> Broadcast:
    seeds = items.select(F.explode("seeds").alias("seed"))
    cells = np.zeros(min(1 << seeds.count().bit_length(), MAX_FILTER_CELLS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in FILTER_BIT_SHIFTS
    )
    cell_index = F.col("seed").bitwiseAND(len(cells) - 1).alias("cell")
    cell_masks = (
        seeds.groupBy(cell_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _explode_seeds() -> Column:
    return F.explode(F.array_distinct("seeds")).alias("seed")


def _find_seed_hits(
    documents: DataFrame, seed_filter: Broadcast, min_match: int
) -> DataFrame:
    """For each document with Bloom filter hits, return those `seeds` with their first-word indices and spans."""
    schema = (
        "seeds array<bigint>, places array<int>, starts array<int>, ends array<int>"
    )
    keyed = documents.select(document_key(documents).alias("key"), "text")
    seed_hits = with_text_columns(
        keyed,
        partial(_find_block_seed_hits, seed_filter=seed_filter, min_match=min_match),
        schema,
    )
    return seed_hits.where(F.size("seeds") > 0).drop("text").dropDuplicates(["key"])


def _find_block_seed_hits(
    texts: pa.Array, seed_filter: Broadcast, min_match: int
) -> dict:
    words = tokenize_alphanumeric(texts)
    seeds, last_word_indices = words.ngrams(min_match)
    cells = seed_filter.value[seeds.view(np.int64) & (len(seed_filter.value) - 1)]
    for shift in FILTER_BIT_SHIFTS:
        hit_indices = np.flatnonzero(cells >> (seeds >> shift & 63) & 1)
        seeds = seeds[hit_indices]
        last_word_indices = last_word_indices[hit_indices]
        cells = cells[hit_indices]

    first_word_indices = last_word_indices - (min_match - 1)
    positions = first_word_indices - words.offsets[words.owners[first_word_indices]]
    starts, ends = words.spans(first_word_indices, last_word_indices)
    offsets = np.searchsorted(last_word_indices, words.offsets)
    columns = {"seeds": seeds, "places": positions, "starts": starts, "ends": ends}
    return {name: to_list_array(values, offsets) for name, values in columns.items()}


def _select_probe_seeds(
    items: DataFrame, doc_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select rare seeds for each item such that any document reaching `min_coverage` contains at least one.

    A word's frequency is that of the most frequent seed covering it. If a document must cover n words, seeds more
    frequent than the item's nth most frequent word cover fewer than n, so it must also contain one of the others.
    """
    item_seeds = items.select("item", F.posexplode("seeds").alias("place", "seed"))
    seed_counts = item_seeds.join(
        doc_seeds.groupBy("seed").count(), "seed", "left"
    ).fillna({"count": 0})
    seeds = seed_counts.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("place", "count", "seed"))).alias("seeds")
    )
    word_count_sql = f"size(seeds) + {min_match - 1}"
    covering_seeds_sql = (
        f"slice(seeds, greatest(word - {min_match - 1}, 1), least(word, {min_match}))"
    )
    word_freqs_sql = f"transform(sequence(1, {word_count_sql}), word -> array_max({covering_seeds_sql}.count))"
    min_words = F.greatest(
        F.ceil(F.expr(word_count_sql) * min_coverage - 1e-9), F.lit(1)
    ).cast("int")
    with_cutoff = seeds.withColumn(
        "most", F.element_at(F.sort_array(F.expr(word_freqs_sql), asc=False), min_words)
    )
    return (
        with_cutoff.select("item", "most", F.inline("seeds"))
        .where("count BETWEEN 1 AND most")
        .select("item", "seed")
    )


def _collect_shared_seeds(
    candidate_pairs: DataFrame, items: DataFrame, seed_hits: DataFrame
) -> DataFrame:
    """For each pair, collect the document's hits on the item's seeds, sorted by position (at most one per word)."""
    pair_seeds = candidate_pairs.join(items, "item").select(
        "key", "item", _explode_seeds()
    )
    explode_hits_sql = (
        "inline(arrays_zip(places, seeds, starts, ends)) AS (place, seed, start, end)"
    )
    hits = null_safe_semi_join(seed_hits, candidate_pairs, "key").selectExpr(
        "key", explode_hits_sql
    )
    sorted_hits = F.sort_array(F.collect_list(F.array("place", "seed", "start", "end")))
    return (
        pair_seeds.join(hits, ["key", "seed"])
        .groupBy("key", "item")
        .agg(F.flatten(sorted_hits).alias("shared"))
    )


def _compute_tilings(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, tilings = [], []
        for item_words, seeds, hits in zip(
            *(
                from_list_array(batch[name])
                for name in ("item_words", "seeds", "shared")
            )
        ):
            item_words = item_words.tolist()
            excerpt, starts, ends = _reconstruct_excerpt(
                item_words, seeds.tolist(), hits.reshape(-1, 4).tolist(), min_match
            )
            tiles = greedy_string_tiling(item_words, excerpt, min_match)
            coverages.append(sum(tile.length for tile in tiles) / len(item_words))
            tilings.append(
                [
                    (starts[excerpt_pos], ends[excerpt_pos + length], item_pos, length)
                    for item_pos, excerpt_pos, length in tiles
                ]
            )
        yield pa.record_batch(
            [batch["key"], batch["item_id"], coverages, tilings], schema=OVERLAP_SCHEMA
        )


def _reconstruct_excerpt(
    item_words: list[int], seeds: list[int], hits: list[list[int]], min_match: int
) -> tuple[list, dict, dict]:
    """Rebuild the document's matched words from the item's words, and map seed boundaries to document offsets."""
    seed_positions = {seed: position for position, seed in enumerate(seeds)}
    words, starts, ends, covered_end = [], {}, {}, 0
    for position, seed, start, end in hits:
        if position > covered_end:
            words.append(GAP_TOKEN)
        words += item_words[
            seed_positions[seed]
            + max(covered_end - position, 0) : seed_positions[seed]
            + min_match
        ]
        covered_end = position + min_match
        starts[len(words) - min_match], ends[len(words)] = start, end
    return words, starts, ends
