"""Exact trigram Jaccard similarity join that avoids comparing all pairs.

Identical texts are deduplicated before comparison, and each text's trigrams are sorted by ascending frequency.
Similar texts must then share two of their first few trigrams, so only texts with such a pair in common are
compared (prefix filtering). Trigrams of common words like 'services' sort last and generate no candidates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import enrich, many_to_many_join, lookup_join, union_all
from milepost.sources.scratch import materialize

# Longer texts would produce too many pairs of prefix trigrams, so they use single-trigram signatures.
MAX_TRIGRAMS_FOR_PAIRS = 64


def trigrams(text: Column | str) -> Column:
    """Return the distinct three-character substrings of `text`."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def similarity_join(
    probes: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    """Return all (`probe_id`, `target_id`) pairs with a `similarity` of at least `threshold`.

    Both inputs must have a unique `id` and a `text` column; pass the smaller one as `probes`. Texts without
    trigrams never match.
    """
    min_similarity = Fraction(str(threshold))
    combined = union_all(
        [
            probes.withColumn("is_probe", F.lit(True)),
            targets.withColumn("is_probe", F.lit(False)),
        ]
    )
    records = materialize(
        combined.filter("length(text) >= 3").selectExpr(
            "*", "unhex(md5(text)) AS digest"
        ),
        "texts",
    )
    trigram_sets = materialize(_build_ordered_trigrams(records), "trigrams")

    probe_signatures = materialize(
        _build_signatures(trigram_sets.filter("is_probe"), "probe", min_similarity),
        "signatures",
    )
    target_signatures = _build_signatures(
        trigram_sets.filter("is_target"), "target", min_similarity
    )
    candidates = (
        many_to_many_join(
            target_signatures,
            probe_signatures,
            "signature",
            left_key="target",
            right_key="probe",
        )
        .filter(
            _meets_threshold_sql("least(probe_reach, target_reach)", min_similarity)
        )
        .select("probe", "target", "probe_size", "target_size")
        .distinct()
    )
    trigram_lookups = [
        (trigram_sets.selectExpr(f"digest AS {side}", f"grams AS {side}_grams"), side)
        for side in ("probe", "target")
    ]
    matches = (
        enrich(candidates, trigram_lookups)
        .withColumn("shared", F.size(F.array_intersect("probe_grams", "target_grams")))
        .filter(_meets_threshold_sql("shared", min_similarity))
        .selectExpr(
            "probe",
            "target",
            "shared / (probe_size + target_size - shared) AS similarity",
        )
    )
    probe_ids = records.filter("is_probe").selectExpr(
        "digest AS probe", "id AS probe_id"
    )
    target_ids = records.filter("NOT is_probe").selectExpr(
        "digest AS target", "id AS target_id"
    )
    probe_matches = many_to_many_join(
        materialize(matches, "matches"),
        probe_ids,
        "probe",
        left_key="target",
        right_key="probe_id",
    )
    pairs = many_to_many_join(
        probe_matches, target_ids, "target", left_key="probe_id", right_key="target_id"
    )
    return pairs.select("probe_id", "target_id", "similarity")


def _meets_threshold_sql(overlap: str, threshold: Fraction) -> str:
    """Build a SQL predicate testing whether `overlap` shared trigrams meet the threshold, in exact integer math."""
    return f"{overlap} * {threshold.numerator + threshold.denominator}L >= (probe_size + target_size) * {threshold.numerator}L"


def _build_ordered_trigrams(records: DataFrame) -> DataFrame:
    """Return each distinct text's `digest`, probe and target flags, and `grams` sorted by ascending frequency."""
    occurrences = (
        records.groupBy("digest", "text")
        .agg(
            F.expr("bool_or(is_probe) AS is_probe"),
            F.expr("bool_or(NOT is_probe) AS is_target"),
        )
        .select(
            "digest", "is_probe", "is_target", F.explode(trigrams("text")).alias("gram")
        )
    )
    with_frequencies = lookup_join(
        occurrences, occurrences.groupBy("gram").count(), "gram"
    )
    sorted_grams = F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"]
    return with_frequencies.groupBy("digest", "is_probe", "is_target").agg(
        sorted_grams.alias("grams")
    )


def _build_signatures(
    trigram_sets: DataFrame, side: str, threshold: Fraction
) -> DataFrame:
    """Build one side's join signatures, each with an upper bound (`reach`) on the overlap of a match starting there.

    A probe uses pair or single-trigram signatures depending on its size. A target emits every signature
    type used by probes whose size is compatible with its own.
    """

    def min_overlap_sql(size: str) -> str:
        return f"CAST(({size} * {threshold.numerator}L + {threshold.denominator - 1}) div {threshold.denominator} AS int)"

    min_size, max_size = "size", "size"
    if side == "target":
        min_size = min_overlap_sql("size")
        max_size = f"(size * {threshold.denominator}L div {threshold.numerator})"
    uses_pairs = f"size >= 2 AND {min_overlap_sql(max_size)} >= 2 AND {min_size} <= {MAX_TRIGRAMS_FOR_PAIRS}"
    uses_singles = (
        f"{min_overlap_sql(min_size)} < 2 OR {max_size} > {MAX_TRIGRAMS_FOR_PAIRS}"
    )
    with_sizes = trigram_sets.selectExpr("digest", "grams", "size(grams) AS size")
    prefix_grams = with_sizes.selectExpr(
        "*",
        f"posexplode(slice(grams, 1, size - {min_overlap_sql('size')} + 2)) AS (place, gram)",
    )
    pairs = prefix_grams.filter(uses_pairs).selectExpr(
        "*", "explode(slice(grams, 1, place)) AS earlier"
    )
    signatures = [
        pairs.selectExpr(
            "digest", "size", "xxhash64(earlier, gram)", "size - place + 1"
        ),
        prefix_grams.filter(uses_singles).selectExpr(
            "digest", "size", "xxhash64(gram)", "size - place"
        ),
    ]
    return union_all(
        df.toDF(side, f"{side}_size", "signature", f"{side}_reach") for df in signatures
    )
