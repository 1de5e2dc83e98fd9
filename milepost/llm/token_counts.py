"""Maintain token counts incrementally across edits, without re-encoding whole documents.

A byte-pair tokenizer first splits text into pre-tokens and never merges across them, so a document's token count
is the sum over any chunks split at pre-token boundaries. Each document stores a segment tree over such chunks.
An edit uses the character counts to locate the affected leaves, re-encodes them, and propagates the updated
token counts to the root.

Rows are processed independently, so ids may be null or duplicated. Null text is treated as empty and has no tokens.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame

from milepost.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from milepost.llm.frames import with_text_columns

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions that are pre-token boundaries regardless of any context beyond the two adjacent characters.
SAFE_BOUNDARY_PATTERN = r"(?<=\S)(?=\s)|(?<=[A-Za-z0-9ぁ-ゖ一-龥])(?=[!-/:-@、。，])"

LEAF_CHARS = 96
# Insertions may grow a leaf to this multiple of its normal size before the tree is rebuilt.
MAX_LEAF_GROWTH = 4

TREE_SCHEMA = "n_tokens bigint, tree_chars array<int>, tree_tokens array<int>"
EDITS_TYPE = "array<struct<start:bigint,end:bigint,replacement:string>>"


class Tokenizer:
    """A byte-level BPE tokenizer. Its rank file is read on the driver and serialized with the tasks.

    `rank_file` defaults to `DEFAULT_RANK_FILE` in the TOKENIZER_DIR folder. A leaf ends at the first safe
    boundary after `leaf_chars` characters. Special token strings are encoded as ordinary text.
    """

    def __init__(self, rank_file: str | None = None, leaf_chars: int = LEAF_CHARS):
        self._ranks = Path(
            rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        ).read_bytes()
        self._leaf = regex.compile(
            rf"(?s).{{1,{leaf_chars}}}.*?(?:{SAFE_BOUNDARY_PATTERN}|\Z)"
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._ranks.splitlines())
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def leaves(self, text: str) -> np.ndarray:
        """Split text at safe boundaries and return one row of (character count, token count) per chunk."""
        chunks = self._leaf.findall(text)
        tokens = map(self._encoding.encode_ordinary, chunks)
        return np.array([list(map(len, chunks)), list(map(len, tokens))], np.int32).T


@dataclass
class TokenTree:
    """A segment tree of character and token counts. Row 1 is the root, and row n has children 2n and 2n + 1."""

    sums: np.ndarray

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), np.int32))
        tree._store(width, leaves)
        return tree

    def edit(
        self, text: str, start: int, end: int, replacement: str, tokenizer: Tokenizer
    ) -> int:
        """Update the tree for a replacement of `text[start:end]` and return the number of characters re-encoded.

        The region includes one unchanged character on each side, so its endpoints remain safe boundaries.
        """
        first, region_start = self._locate(max(start - 1, 0))
        last, last_start = self._locate(max(min(end, len(text) - 1), 0))
        region = (
            text[region_start:start]
            + replacement
            + text[end : last_start + self.sums[last, 0]]
        )
        leaves = tokenizer.leaves(region)
        slots = np.zeros((last - first + 1, 2), np.int32)
        if len(leaves) <= MAX_LEAF_GROWTH * len(slots):
            np.add.at(
                slots,
                np.arange(len(leaves)) * len(slots) // max(len(leaves), 1),
                leaves,
            )
            self._store(first, slots)
        else:
            spliced = np.concatenate(
                [self.sums[len(self.sums) // 2 : first], leaves, self.sums[last + 1 :]]
            )
            self.sums = self.over(spliced[spliced[:, 0] > 0]).sums
        return len(region)

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at `position`."""
        node, start = 1, 0
        while 2 * node < len(self.sums):
            middle = start + self.sums.item(2 * node, 0)
            node, start = (
                (2 * node, start) if position < middle else (2 * node + 1, middle)
            )
        return node, start

    def _store(self, first: int, leaves: np.ndarray) -> None:
        """Overwrite a contiguous range of leaves and recompute their ancestors' sums."""
        sums, stop = self.sums, first + len(leaves)
        sums[first:stop] = leaves
        while first > 1:
            first, stop = first // 2, (stop + 1) // 2
            sums[first:stop] = (
                sums[2 * first : 2 * stop : 2] + sums[2 * first + 1 : 2 * stop : 2]
            )


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace `n_tokens` and the segment tree columns `tree_chars` and `tree_tokens`.

    The result can be saved and passed to `apply_edits` later.
    """

    def build_trees(texts: pa.Array) -> dict:
        return _tree_columns(
            [TokenTree.over(tokenizer.leaves(text)) for text in texts.to_pylist()]
        )

    return with_text_columns(documents, build_trees, TREE_SCHEMA)


def apply_edits(documents: DataFrame, edits: Column, tokenizer: Tokenizer) -> DataFrame:
    """Edit `text` and update `n_tokens` and the tree. The input must come from `count_tokens` with the same tokenizer.

    `edits` is an array of (start, end, replacement) with offsets in code points. Each edit applies to the result
    of the previous one. Offsets are clamped to the text. A null end inserts, a null replacement deletes, and a
    null array, edit or start is a no-op. `reencoded_chars` reports the number of characters re-encoded.
    """
    schema = f"text string, {TREE_SCHEMA}, reencoded_chars bigint"
    columns = (
        documents["tree_chars"],
        documents["tree_tokens"],
        edits.cast(EDITS_TYPE),
    )
    return with_text_columns(
        documents, partial(_apply_block_edits, tokenizer=tokenizer), schema, *columns
    )


def _apply_block_edits(
    texts: pa.Array,
    chars: pa.Array,
    tokens: pa.Array,
    edits: pa.Array,
    tokenizer: Tokenizer,
) -> dict:
    trees = [
        TokenTree(np.stack(sums, axis=1))
        for sums in zip(from_list_array(chars), from_list_array(tokens))
    ]
    texts = texts.to_pylist()
    reencoded_chars = [0] * len(trees)
    for row, (tree, row_edits) in enumerate(zip(trees, edits.to_pylist())):
        if tree.sums[1, 0] != len(texts[row]):
            raise ValueError(
                "a text was changed after it was counted, but not through apply_edits"
            )
        for edit in row_edits or ():
            if edit is None or edit["start"] is None:
                continue
            text = texts[row]
            replacement = edit["replacement"] or ""
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["end"] or 0, start), len(text))
            reencoded_chars[row] += tree.edit(text, start, end, replacement, tokenizer)
            texts[row] = text[:start] + replacement + text[end:]
    return {"text": texts, **_tree_columns(trees), "reencoded_chars": reencoded_chars}


def _tree_columns(trees: list[TokenTree]) -> dict:
    chars, tokens = np.concatenate([tree.sums for tree in trees]).T
    offsets = lengths_to_offsets([len(tree.sums) for tree in trees])
    return {
        "n_tokens": tokens[offsets[:-1] + 1],
        "tree_chars": to_list_array(chars, offsets),
        "tree_tokens": to_list_array(tokens, offsets),
    }
