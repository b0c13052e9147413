"""Align the tokens that two tokenizers make of the same texts, by coalescing intervals.

Every token covers a range of bytes. All ranges of both sides are sorted by their start
and the furthest end so far runs along; where a start reaches it, no token crosses, and a
new group begins. Within a group, ranges that overlap are matched.

Texts are cut where neither tokenizer joins anything, mostly into words, so that only
distinct pieces are encoded and aligned; a document's groups are those of its pieces in
order. How often two tokens end together is counted over all documents. The few most
frequent pairs, whose number is bounded, go to all tasks; the others are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.llm.byte_bpe import PATTERN
from cellscope.llm.segment_ids import Lists, Remembered, space_led_pieces
from cellscope.llm.wordscan import hash_spans, text_blocks
from cellscope.sources.storage import pin, scratch_path, ship_library
from cellscope.sources.tables import read_table

#: Pairs with more than one in so many of all links go to every task; there can be no more of them than this.
FREQUENT_PAIRS = 1 << 17


def coalesce(a_start, a_end, b_start, b_end) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every A and every B range. Groups are the finest cut of the line
    that no range crosses."""
    starts, ends = np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order]) if len(order) else ends
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.append(False, starts[order][1:] >= reach[:-1])) if len(order) else 0
    return group[: len(a_start)], group[len(a_start) :]


def overlaps(a_start, a_end, b_start, b_end) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all A and B ranges that share a byte; each side is in order, without gaps."""
    low = np.searchsorted(b_end, a_start, side="right")
    sizes = np.searchsorted(b_start, a_end, side="left") - low
    left = np.repeat(np.arange(len(a_start)), sizes)
    return left, np.arange(len(left)) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)


#: What follows a token in the text of groups: its side goes on, B begins, a group begins, the piece ends.
MARKS = (",", "|", ";", "")


class Aligner:
    """Groups and links of pieces of text between two tokenizers.

    A is a byte-level tokenizer file of the tokenizers library, B a sentencepiece model
    that puts a space before a text. Pieces start with a space, so many can be encoded
    as one text and told apart by their bytes."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        vocabulary = byte_level_vocabulary(json.loads(byte_level_json))
        self._a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a_bytes[i] = token
        b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self._b.id_to_piece(list(range(len(self._b)))))
        ]
        self._bytes = a_bytes, b_bytes
        self._widths = tuple(np.array(list(map(len, side)), np.int64) for side in self._bytes)
        self._most = max(len(a_bytes), len(b_bytes))
        self._written = [f"{i}{mark}" for mark in MARKS for i in range(self._most)]
        self.pieces = Remembered(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.groups: list[str | None] = []
        self.sizes = [Lists(np.int64) for _ in range(3)]
        #: Numbers of the pairs that end together; ``pairs`` has the pairs in that order.
        self.links, self.pairs = Lists(np.int64), np.zeros(0, np.int64)

    def _encode(self, text: bytes, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Ids of both sides and where they end, or None if a side does not give the text
        back or joins bytes across a bound."""
        string, sides = text.decode(), []
        # The model adds the first space itself, but not to an empty text.
        b = self._b.encode(string[1:], num_threads=1) if len(string) > 1 else [self._b.piece_to_id("▁")]
        for ids, table, widths in zip((self._a.encode_ordinary(string), b), self._bytes, self._widths, strict=True):
            if b"".join(map(table.__getitem__, ids)) != text:
                return None
            flat = np.array(ids, np.int64)
            ends = np.cumsum(widths[flat])
            if not np.array_equal(ends[np.searchsorted(ends, bounds)], bounds):
                return None
            sides.append((flat, ends))
        return sides

    def _learn(self, pieces: list[bytes]) -> None:
        # White space at the end of a text would run into the next piece.
        apart = np.array([p[-1:].isspace() or not p[-1] < 0x80 and p.decode()[-1].isspace() for p in pieces])
        sizes = np.array(list(map(len, pieces)), np.int64)
        joined = [i for i, alone in enumerate(apart.tolist()) if not alone]
        at_once = self._encode(b"".join([pieces[i] for i in joined]), np.cumsum(sizes[joined])) if joined else []
        if at_once is None:
            apart[:] = True
        single = [(i, self._encode(pieces[i], sizes[i : i + 1])) for i in np.flatnonzero(apart).tolist()]
        good = ~apart
        good[[i for i, found in single if found is not None]] = True
        # All ranges on one line, where each piece has a place of its own.
        place = np.cumsum(sizes) - sizes
        flat = [[np.zeros(0, np.int64)] * 3 for _ in range(2)]
        parts: list[list] = [[], []]
        if at_once and not apart.all():
            for side, (ids, ends) in zip(parts, at_once, strict=True):
                bounds = np.cumsum(sizes[joined])
                of = np.searchsorted(bounds, ends)
                side.append((np.array(joined)[of], ids, ends - (bounds - sizes[joined])[of]))
        for i, found in single:
            for side, (ids, ends) in zip(parts, found or (), strict=False):
                side.append((np.full(len(ids), i), ids, ends))
        for side, found in enumerate(parts):
            if found:
                of, ids, ends = (np.concatenate(column) for column in zip(*found, strict=True))
                order = np.argsort(of, kind="stable")
                flat[side] = [of[order], ids[order], (ends + place[of])[order]]
        (a_of, a_ids, a_end), (b_of, b_ids, b_end) = flat
        a_start, b_start = a_end - self._widths[0][a_ids], b_end - self._widths[1][b_ids]
        a_group, b_group = coalesce(a_start, a_end, b_start, b_end)
        left, right = overlaps(a_start, a_end, b_start, b_end)
        together = a_end[left] == b_end[right]
        left, right = left[together], right[together]

        links = (a_ids[left] << 32) | b_ids[right]
        self.links.add(self._numbered(links), np.bincount(a_of[left], minlength=len(pieces)))
        begins = np.append(True, a_group[1:] != a_group[:-1])[: len(a_group)]
        counts = [np.bincount(of, minlength=len(pieces)) for of in (a_of, b_of, a_of[begins])]
        for kept, values in zip(self.sizes, counts, strict=True):
            kept.add(values, np.ones(len(pieces), np.int64))
        self._write(pieces, good, a_of, a_ids, a_group, b_of, b_ids, b_group)
    def _numbered(self, links: np.ndarray) -> np.ndarray:
        new = np.setdiff1d(links, self.pairs)
        self.pairs = np.concatenate([self.pairs, new])
        order = np.argsort(self.pairs)
        return order[np.searchsorted(self.pairs[order], links)]

    def _write(self, pieces, good, a_of, a_ids, a_group, b_of, b_ids, b_group) -> None:
        """Write out each piece's groups; pieces without good tokens get None."""
        of, ids, group = (np.concatenate(c) for c in ((a_of, b_of), (a_ids, b_ids), (a_group, b_group)))
        side = np.repeat([0, 1], [len(a_ids), len(b_ids)])
        order = np.lexsort((side, group))
        of, ids, group, side = of[order], ids[order], group[order], side[order]
        mark = np.full(len(ids), 3)
        new_piece, new_group, new_side = (np.diff(x) != 0 for x in (of, group, side))
        mark[:-1] = np.select([new_piece, new_group, new_side], [3, 2, 1], 0)
        names = list(map(self._written.__getitem__, (mark * self._most + ids).tolist()))
        cuts = np.searchsorted(of, np.arange(len(pieces) + 1)).tolist()
        self.groups += ["".join(names[s:e]) if ok else None for s, e, ok in zip(cuts, cuts[1:], good.tolist())]


def byte_level_vocabulary(tokenizer: dict) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level tokenizer file whose ids follow its merges.

    In the file, printable Latin-1 characters stand for their own byte and characters
    from 256 on for the others, in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in tokenizer["added_tokens"]}
    vocabulary = tokenizer["model"]["vocab"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in tokenizer["model"]["merges"]]
    ids = [vocabulary[token] for token in merged]
    if tokenizer["normalizer"] or any(x >= y for x, y in zip(ids, ids[1:])):
        raise ValueError("the first tokenizer must be byte-level, without a normaliser, with ids in the order of its merges")
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}


def _with_leading_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A space before each text that is not empty."""
    some = np.diff(offsets) > 0
    return np.insert(data, offsets[:-1][some], 0x20), offsets + np.append(0, np.cumsum(some))


ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"
)


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes, digest: bool = False) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): numbers of tokens and groups, the groups as
    ``a1,a2|b1;a3|b2,b3`` (ids of both tokenizers in order), the ``pairs`` of tokens that end
    together in it, as ``a << 32 | b``, and how many ``times`` each does.

    With ``digest``, ``groups`` holds the SHA-256 in place of the text. A text that is
    null or empty, or that either tokenizer does not give back byte by byte, has no
    tokens and an empty ``groups``. ``doc_id`` holds whole numbers; other columns are ignored."""
    ship_library(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_json, piece_model)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch.column(1)):
                data, offsets = _with_leading_space(data, offsets)
                starts = space_led_pieces(data, offsets)
                ends = np.append(starts[1:], len(data))[: len(starts)]
                hashes = hash_spans(data, ends - starts) if len(starts) else np.zeros(0, np.uint64)
                numbers = aligner.pieces.numbers(hashes, data, starts, ends)
                cuts = np.searchsorted(starts, offsets).tolist()
                names = list(map(aligner.groups.__getitem__, numbers.tolist()))
                lines = [names[s:e] for s, e in zip(cuts, cuts[1:])]
                lost = np.array([None in line for line in lines])
                text = np.repeat(np.arange(len(lines)), np.diff(cuts))
                numbers, text = numbers[~lost[text]], text[~lost[text]]
                joined = ["" if bad else ";".join(line) for line, bad in zip(lines, lost, strict=True)]
                if digest:
                    joined = [line and hashlib.sha256(line.encode()).hexdigest() for line in joined]
                sums = [
                    np.bincount(text, sizes.take(numbers), minlength=len(lines)).astype(np.int64) for sizes in aligner.sizes
                ]
                keyed = np.repeat(text << 32, aligner.links.sizes(numbers)) | aligner.links.take(numbers)
                keyed.sort()
                new = np.flatnonzero(np.append(True, keyed[1:] != keyed[:-1])[: len(keyed)])
                times, keyed = np.diff(np.append(new, len(keyed))).astype(np.int32), keyed[new]
                pairs = aligner.pairs[keyed & 0xFFFFFFFF]
                first = pa.array(np.searchsorted(keyed >> 32, np.arange(len(lines) + 1)).astype(np.int32))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(rows.start, rows.stop - rows.start),
                        *map(pa.array, sums), pa.array(joined, pa.string()),
                        pa.ListArray.from_arrays(first, pa.array(pairs)), pa.ListArray.from_arrays(first, pa.array(times)),
                    ],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, ALIGNED_SCHEMA)


def with_agreement(aligned: DataFrame) -> DataFrame:
    """``aligned``, from :func:`align_tokens`, with three columns in place of ``pairs`` and
    ``times``: ``n_links``; ``n_best``, the links whose pair is the most frequent one of
    its B token in all documents, ties included; and ``count_sum``, the frequencies
    of all links' pairs added up."""
    spark = aligned.sparkSession
    stored = scratch_path(spark, "aligned-tokens")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(stored)
    aligned = spark.read.parquet(stored)
    entries = F.explode(F.arrays_zip("pairs", "times")).alias("e")
    counts = aligned.select(entries).groupBy(F.col("e.pairs").alias("pair")).agg(F.sum("e.times").alias("n"))
    # One B token meets at most the whole vocabulary of A.
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    counts = pin(counts.select("pair", "n", (F.col("n") == most).alias("best")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") * FREQUENT_PAIRS > total).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            pairs, times = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            of = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            here = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            hits, at = of[here], place[here]
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(3)]
            np.add.at(sums[0], of, times)
            np.add.at(sums[1], hits, times[here] * best[at])
            np.add.at(sums[2], hits, times[here] * n[at])
            first = pa.array(np.searchsorted(of[~here], np.arange(batch.num_rows + 1)).astype(np.int32))
            rest = [pa.ListArray.from_arrays(first, pa.array(x[~here])) for x in (pairs, times)]
            yield pa.record_batch([batch.column(0), *map(pa.array, sums), *rest], names=["row", "n_links", "n_best", "count_sum", "pairs", "times"])

    found = pin(
        aligned.select("row", "pairs", "times").mapInArrow(
            look_up, "row long, n_links long, n_best long, count_sum long, pairs array<long>, times array<int>"
        )
    )
    rare = found.select("row", entries).select("row", F.col("e.pairs").alias("pair"), F.col("e.times").alias("times"))
    rest = (
        rare.join(counts, "pair")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    )
    summed = found.drop("pairs", "times").join(rest, "row", "left").select(
        "row", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
    )
    return aligned.drop("pairs", "times").join(summed, "row").drop("row")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        piece_model = file.read()
    aligned = with_agreement(align_tokens(read_table(spark, tables_dir, "documents"), byte_level, piece_model, digest=True))
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
