"""Update token counts incrementally after edits, without re-encoding whole documents.

BPE never merges across pre-tokens, so token counts are additive over chunks split at pre-token boundaries. Each
document has a segment tree whose leaves are short chunks of whole pre-tokens and whose nodes hold subtree character
and token counts. An edit locates the affected leaves by character offset, re-encodes only those, and propagates the
changes to the root. The trees are ordinary columns, so they can be persisted with the text between cleaning steps.
"""

import re
from dataclasses import dataclass, field
from itertools import zip_longest
from operator import add

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.frames import with_struct_fields
from comeback.llm.texts import map_rows
from comeback.llm.tokenizer import encode, load_encoding

LEAF_CHARS = 256

# Matches a character that ends a pre-token in any context: before whitespace, or ending a word before punctuation.
SAFE_SPLIT_PATTERN = re.compile(r"\S(?=[ \t\n\r])|[^\W_](?=[,.;!?，。、])")

TOKEN_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add `n_tokens` and `token_tree` computed from the full `text`, replacing existing columns with those names.

    Null or empty text has zero tokens. Rows are processed independently, so duplicate rows get identical results and
    empty input produces empty output. No shuffle is required.
    """
    encoding = docs.sparkSession.sparkContext.broadcast(load_encoding(ranks_path))

    def count_row_tokens(text: str | None) -> dict:
        tree = TokenCounter(encoding.value, leaf_chars).index(text or "")
        return {"n_tokens": tree.total, "token_tree": vars(tree)}

    return with_struct_fields(
        docs,
        map_rows(
            count_row_tokens,
            f"n_tokens long, token_tree {TOKEN_TREE_TYPE}",
            F.col("text"),
        ),
    )


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an `edits` array to each document from a DataFrame of (doc_id, start, end, replacement)."""
    edits_by_doc = edits.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end", "replacement")).alias("edits")
    )
    return docs.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(
    docs: DataFrame, ranks_path: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply each row's `edits` to the output of `count_tokens`, updating `text`, `n_tokens` and `token_tree`.

    An edit replaces the code points in [`start`, `end`) of the current text with `replacement`. The added column
    `n_chars_reencoded` holds the number of re-encoded characters. The BPE ranks must match those used for the tree.

    Edits are deduplicated and applied in (start, end, replacement) order. Each is clipped to the text bounds and to
    the end of the previous edit. An edit with a null start is ignored, a null end inserts, and a null replacement
    deletes. Null text is treated as empty, but stays null if there are no edits. A null tree is rebuilt.
    """
    encoding = docs.sparkSession.sparkContext.broadcast(load_encoding(ranks_path))

    def edit_row(
        text: str | None, stored_tree: dict | None, edits: list[dict | None] | None
    ) -> dict:
        counter = TokenCounter(encoding.value, leaf_chars)
        tree = TokenTree(**stored_tree) if stored_tree else counter.index(text or "")
        valid_edits = {
            (
                edit["start"],
                max(edit["end"] or 0, edit["start"]),
                edit["replacement"] or "",
            )
            for edit in edits or ()
            if edit and edit["start"] is not None
        }
        text, n_reencoded = (
            counter.edit(text or "", tree, sorted(valid_edits))
            if valid_edits
            else (text, 0)
        )
        return {
            "text": text,
            "n_tokens": tree.total,
            "token_tree": vars(tree),
            "n_chars_reencoded": n_reencoded,
        }

    schema = f"text string, n_tokens long, token_tree {TOKEN_TREE_TYPE}, n_chars_reencoded long"
    return with_struct_fields(
        docs,
        map_rows(edit_row, schema, F.col("text"), F.col("token_tree"), F.col("edits")),
    )


@dataclass
class TokenTree:
    """Segment tree of character and token counts. Node 1 is the root; node `n` has children `2n` and `2n + 1`."""

    chars: list[int]
    tokens: list[int]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing the character at `offset`, and that leaf's start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Overwrite leaves `first` through `last`, zeroing any unused ones, and update their ancestors' sums."""
        for sums, values in ((self.chars, chars), (self.tokens, tokens)):
            for node, value in zip_longest(range(first, last + 1), values, fillvalue=0):
                delta = value - sums[node]
                while node:
                    sums[node] += delta
                    node //= 2

    def widen(self, insertions: dict[int, tuple[list[int], list[int]]]) -> None:
        """Rebuild the tree from its counts, expanding the empty leaves in `insertions` and dropping other empty ones."""
        chars, tokens = [], []
        for leaf in range(len(self.chars) // 2, len(self.chars)):
            if leaf in insertions or self.chars[leaf]:
                new_chars, new_tokens = insertions.get(
                    leaf, ([self.chars[leaf]], [self.tokens[leaf]])
                )
                chars += new_chars
                tokens += new_tokens
        self.chars, self.tokens = _build_sum_tree(chars), _build_sum_tree(tokens)


@dataclass
class EditRegion:
    """Leaves `first` through `last`, covering the text range [`start`, `end`), and the edits within that range."""

    first: int
    last: int
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)


@dataclass(frozen=True)
class TokenCounter:
    encoding: tiktoken.Encoding
    leaf_chars: int

    def index(self, text: str) -> TokenTree:
        return TokenTree(*map(_build_sum_tree, self._leaves(text, self.leaf_chars)))

    def edit(
        self, text: str, tree: TokenTree, edits: list[tuple[int, int, str]]
    ) -> tuple[str, int]:
        """Apply sorted edits, updating the tree in place. Return the new text and the re-encoded character count."""
        regions = _find_edit_regions(text, tree, edits)
        n_reencoded = 0
        overflow = {}
        for region in regions:
            edited = _splice_edits(text, region.start, region.end, region.edits)
            n_leaves = region.last - region.first + 1
            n_reencoded += len(edited)
            if len(edited) <= 4 * n_leaves * self.leaf_chars:
                leaves = self._leaves(
                    edited, max(self.leaf_chars, -(-len(edited) // n_leaves))
                )
            else:
                leaves, overflow[region.first] = ([], []), self._leaves(
                    edited, self.leaf_chars
                )
            tree.replace(region.first, region.last, *leaves)
        if overflow:
            tree.widen(overflow)
        return (
            _splice_edits(
                text,
                0,
                len(text),
                [edit for region in regions for edit in region.edits],
            ),
            n_reencoded,
        )

    def _leaves(self, text: str, min_chars: int) -> tuple[list[int], list[int]]:
        """Return per-leaf character and token counts. A leaf ends at the first safe split point after `min_chars`."""
        chars, tokens, start = [], [], 0
        while start < len(text):
            boundary = SAFE_SPLIT_PATTERN.search(text, start + min_chars - 1)
            end = boundary.end() if boundary else len(text)
            chars.append(end - start)
            tokens.append(len(encode(self.encoding, text[start:end])))
            start = end
        return chars, tokens


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = level = leaves + [0] * (width - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


def _find_edit_regions(
    text: str, tree: TokenTree, edits: list[tuple[int, int, str]]
) -> list[EditRegion]:
    """Group edits into leaf ranges, padding by one character per side so the boundaries remain safe split points."""
    regions, clipped_end = [], 0
    for start, end, replacement in edits:
        start = min(max(start, clipped_end), len(text))
        clipped_end = min(max(end, start), len(text))
        first, first_start = tree.locate(max(start - 1, 0))
        last, last_start = tree.locate(max(min(clipped_end, len(text) - 1), 0))
        if not regions or first > regions[-1].last:
            regions.append(EditRegion(first, last, first_start, first_start))
        regions[-1].last, regions[-1].end = last, last_start + tree.chars[last]
        regions[-1].edits.append((start, clipped_end, replacement))
    return regions


def _splice_edits(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += (text[start:edit_start], replacement)
        start = edit_end
    return "".join(parts) + text[start:end]
