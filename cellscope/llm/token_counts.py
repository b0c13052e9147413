"""Token counts that follow edits without encoding whole texts again.

A document keeps a tree of its pre-tokens, the pieces that the tokenizer's pattern
cuts before merging: each node holds the characters and tokens below it. An edit
restarts the pattern just before the changed characters and stops where it meets an
old boundary behind them; from there on the old pieces hold. Only the leaves in
between are encoded again, and only the sums above them change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.byte_bpe import read_ranks
from cellscope.sources.storage import ship_library

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = regex.compile(PATTERN)
#: The pattern decides on a piece by at most this many characters behind it.
LOOK_AHEAD = 2


class TokenTree:
    """A text with the sums of characters and tokens over its pre-tokens."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.text, self._count, self.encoded = text, count, 0
        pieces = _CUT.findall(text)
        self._width = 1 << max(len(pieces) - 1, 0).bit_length()
        self._chars = [0] * (2 * self._width)
        self._tokens = [0] * (2 * self._width)
        for i, piece in enumerate(pieces, self._width):
            self._chars[i], self._tokens[i] = len(piece), count(piece)
        for i in range(self._width - 1, 0, -1):
            self._add_up(i)

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    def _add_up(self, node: int) -> None:
        self._chars[node] = self._chars[2 * node] + self._chars[2 * node + 1]
        self._tokens[node] = self._tokens[2 * node] + self._tokens[2 * node + 1]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where it starts."""
        node, start = 1, 0
        while node < self._width:
            node *= 2
            if place >= start + self._chars[node]:
                start += self._chars[node]
                node += 1
        return node, start

    def replace(self, start: int, length: int, new: str) -> None:
        """Put ``new`` in the place of ``length`` characters from ``start``; both are
        cut to the text's bounds."""
        start = min(max(start, 0), len(self.text))
        stop = min(start + max(length, 0), len(self.text))
        shift, old_size = len(new) - (stop - start), len(self.text)
        self.text = self.text[:start] + new + self.text[stop:]
        first, place = self._leaf_at(min(max(start - LOOK_AHEAD, 0), max(old_size - 1, 0)))
        last, tokens, at = 2 * self._width, 0, place
        while at < len(self.text):
            old = at - shift
            if old >= stop and old < old_size:
                leaf, begins = self._leaf_at(old)
                if begins == old and leaf > first:
                    last = leaf
                    break
            piece = _CUT.match(self.text, at).group()
            tokens += self._count(piece)
            self.encoded += len(piece)
            at += len(piece)
        # The first leaf stands for all new pieces; the other replaced ones are empty.
        self._chars[first], self._tokens[first] = at - place, tokens
        changed = {first // 2}
        for leaf in range(first + 1, last):
            if self._chars[leaf]:
                self._chars[leaf] = self._tokens[leaf] = 0
                changed.add(leaf // 2)
        while changed - {0}:
            for node in changed - {0}:
                self._add_up(node)
            changed = {node // 2 for node in changed if node > 1}


def recount(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, tokens_before, tokens_after, n_chars, n_encoded`` for ``docs``
    with ``text`` and ``edits``, an array of ``start, length, replacement`` that apply in order.

    ``n_encoded`` counts the characters that the edits made it encode again. Null
    texts count as empty; null edits, and edits without a start, change nothing; a
    null length is 0 and a null replacement deletes."""
    ship_library(docs.sparkSession)
    ranks = read_ranks(ranks_file)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        known: dict[str, int] = {}

        def count(piece: str) -> int:
            n = known.get(piece)
            if n is None:
                if len(known) >= 300_000:
                    known.clear()
                n = known[piece] = len(encoding.encode_ordinary(piece))
            return n

        for batch in batches:
            rows = []
            for text, edits in zip(batch.column(1), batch.column(2), strict=True):
                tree = TokenTree(text.as_py() or "", count)
                before = tree.tokens
                for edit in edits.as_py() or []:
                    if edit and edit["start"] is not None:
                        tree.replace(edit["start"], edit["length"] or 0, edit["replacement"] or "")
                rows.append((before, tree.tokens, len(tree.text), tree.encoded))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.record_batch(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns]],
                names=["doc_id", "tokens_before", "tokens_after", "n_chars", "n_encoded"],
            )

    edits = F.col("edits").cast("array<struct<start:int,length:int,replacement:string>>")
    schema = "doc_id long, tokens_before long, tokens_after long, n_chars long, n_encoded long"
    return docs.select(F.col("doc_id").cast("long"), "text", edits.alias("edits")).mapInArrow(scan, schema)
