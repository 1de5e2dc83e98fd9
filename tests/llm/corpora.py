"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SCHEMAS = {
    "documents": f"{DOCUMENTS_SCHEMA}, lang string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo wu zñ".split()
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
CUMULATIVE_WEIGHTS = list(
    accumulate(1 / rank for rank in range(5, len(VOCABULARY) + 5))
)

# Names that the operators use for output or temporary columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row node root size words Score weight label fold block part shard slot file taken target coverage "
    "item_id spans fingerprint n_tokens training attention before range _metadata a.b"
).split()


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(
        random.Random(str(seed)).choices(
            VOCABULARY, cum_weights=CUMULATIVE_WEIGHTS, k=num_words
        )
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total() if left or right else 1.0


EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\r\n\x0b\x0c ", "a"),
    (None, generate_text(30, "no id"), "b"),
    (None, None, None),
    (903, generate_text(40, "repeated row"), "b"),
    (903, generate_text(40, "repeated row"), "b"),
    (904, generate_text(25, "one id"), None),
    (904, generate_text(25, "two texts"), "c"),
    (905, generate_text(60_000, "very long"), "c"),
    (906, "x" * 200_000, "a"),
    (907, "Ünï cödé 😀 İx \x00 漢字、かな。 # a#b", "é"),
    (-908, "lone", ""),
]


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, "a")[:3] for row in rows]
    ).repartition(num_partitions)


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return documents.withColumns(
        {**extra_columns, "a map": F.create_map(F.lit("k"), F.lit(1))}
    )


def write_corpus(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all corpus tables to `folder` and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
