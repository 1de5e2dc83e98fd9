"""Tests that incremental token counts match a full re-encoding of the edited text by a reference library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer as WholeTextTokenizer

from milepost.llm.token_counts import (
    EDITS_TYPE,
    Tokenizer,
    TokenTree,
    apply_edits,
    count_tokens,
)
from milepost.sources.scratch import materialize
from tests.helpers import assert_same_rows, make_df, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    "the",
    " ",
    "  ",
    "\n",
    "'",
    "'s",
    "ll",
    "12",
    ".",
    "!?",
    "é",
    "漢",
    "。",
    "😀",
    " ",
    "\x1c",
    "<|endoftext|>",
]
TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def true_count():
    reference_tokenizer = WholeTextTokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module", params=[1, 5])
def fine_tokenizer(request):
    return Tokenizer(leaf_chars=request.param)


@given(
    text=TEXT,
    edits=st.lists(st.tuples(st.floats(0, 1), st.integers(0, 30), TEXT), max_size=5),
)
@settings(max_examples=300, deadline=None)
def test_tree_sums_are_correct_after_each_edit(true_count, fine_tokenizer, text, edits):
    tree = TokenTree.over(fine_tokenizer.leaves(text))
    assert tree.sums[1].tolist() == [len(text), true_count(text)]
    for start_fraction, removed_chars, replacement in edits:
        start = round(start_fraction * len(text))
        end = min(start + removed_chars, len(text))
        tree.edit(text, start, end, replacement, fine_tokenizer)
        text = text[:start] + replacement + text[end:]
        assert tree.sums[1].tolist() == [len(text), true_count(text)]
        assert (
            tree.sums[1 : len(tree.sums) // 2] == tree.sums[2::2] + tree.sums[3::2]
        ).all()


def test_materialized_trees_update_incrementally_for_edge_case_rows(spark, true_count):
    tokenizer = Tokenizer()
    counted_df = materialize(
        count_tokens(
            with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS)), tokenizer
        ),
        "trees",
    )
    assert_same_rows(
        counted_df.select("doc_id", "n_tokens"),
        [(doc_id, true_count(text)) for doc_id, text, _ in EDGE_CASE_ROWS],
    )

    edited_df = apply_edits(
        counted_df, F.expr("array(struct(3, 9, ' so it is '))"), tokenizer
    )
    expected = [
        (doc_id, f"{(text or '')[:3]} so it is {(text or '')[9:]}")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        edited_df.select("doc_id", "text", "n_tokens"),
        [(*row, true_count(row[1])) for row in expected],
    )
    assert (
        records(edited_df.filter("doc_id = 905").select("reencoded_chars"))[0][
            "reencoded_chars"
        ]
        < 300
    )


def test_handles_null_empty_and_out_of_range_edits(spark, true_count):
    long_text = generate_text(500, 1)
    cases = [
        (None, "one two"),
        ([], "one two"),
        ([None, (None, 2, "x")], "one two"),
        ([(3, None, "s")], "ones two"),
        ([(-5, 4, None)], "two"),
        ([(99, 2, "!"), (0, 3, "1")], "1 two!"),
        ([(0, 99, ""), (0, 0, long_text)], long_text),
    ]
    df = make_df(
        spark,
        f"doc_id bigint, text string, edits {EDITS_TYPE}",
        [(1, "one two", edits) for edits, _ in cases],
    )
    edited_df = apply_edits(count_tokens(df, Tokenizer()), F.col("edits"), Tokenizer())
    assert_same_rows(
        edited_df.select("text", "n_tokens"),
        [(text, true_count(text)) for _, text in cases],
    )


def test_rejects_stale_tree(spark):
    stale_df = count_tokens(corpus(spark, [(1, "one two")], 1), Tokenizer()).withColumn(
        "text", F.lit("other")
    )
    with pytest.raises(PythonException, match="changed after it was counted"):
        apply_edits(stale_df, F.lit(None), Tokenizer()).collect()


def test_empty_input_returns_empty_output(spark):
    assert apply_edits(
        count_tokens(corpus(spark, []), Tokenizer()), F.lit(None), Tokenizer()
    ).isEmpty()
