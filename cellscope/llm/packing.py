"""Pack tokenised documents into sequences of fixed length, concatenate and cut.

Documents lie end to end on one line of tokens, each closed by an end token, and
the line is cut every ``length`` tokens, so only the very last sequence is short.
The first pass tokenises and keeps, with each document, the tokens before it in
its partition. The totals of all partitions, one number each, give the place
where each partition starts. The second pass adds the two and cuts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.segment_ids import Lists, Remembered
from cellscope.llm.wordscan import hash_spans, text_blocks, word_edges
from cellscope.sources.storage import pin, ship_library
from cellscope.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
#: A full stop or comma that ends a word is a token of its own.
_LETTER, _STOP, _SPACE = (np.isin(np.arange(256), list(chars)) for chars in (range(65, 91), b".,", b" \n"))
_LETTER[97:123] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, and where texts start among them; the stop that
    ends a word before a space counts as a word."""
    solid, opens, closes = word_edges(data, offsets)
    end = np.flatnonzero(closes[:-1]) + 1
    stop = end[_STOP[data[end - 1]] & _SPACE[data[end]]] - 1
    stop = stop[(stop > 0) & _LETTER[data[stop - 1]]]
    # A letter before the stop can belong to the text before.
    stop = stop[~np.isin(stop, offsets)]
    opens[stop] = closes[stop - 1] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends, np.zeros(len(offsets), np.int64)
    return hash_spans(data[solid], ends - starts, fold_case=True), starts, ends, np.searchsorted(starts, offsets)


class WordIds:
    """Token ids of texts, looked up by word between ASCII white space.

    The tokenizer ignores case, drops white space and never joins what it
    separates, so a text's ids are those of its words in order. Words are encoded
    once each, in lower case and without the stop that ends them."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        whole, *words = (self._encode([w])[0] for w in ("Ab  cD\n\tEf, g", "ab", "cd", "ef", ",", "g"))
        if whole != [i for ids in words for i in ids]:
            raise ValueError("the tokenizer must ignore case and white space")
        self._known = Remembered(self._learn, self._forget)
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self._ids = Lists(np.uint32)

    def _learn(self, words: list[bytes]) -> None:
        found = self._encode([w.lower().decode() for w in words])
        self._ids.add(np.array(list(chain.from_iterable(found)), np.uint32), np.array(list(map(len, found)), np.int64))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block of texts, end to end, and where each text's start."""
        hashes, starts, ends, text_start = _words(data, offsets)
        numbers = self._known.numbers(hashes, data, starts, ends)
        before = np.append(0, np.cumsum(self._ids.sizes(numbers)))
        return self._ids.take(numbers), before[text_start]


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The process's encoder: tasks that run one after another in a worker share the words met so far."""
    return WordIds(tokenizer_json)


def _tokenise(tokenizer_json: str, end_token: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, before, part = word_ids(tokenizer_json), 0, TaskContext.get().partitionId()
        for batch in batches:
            for rows, data, offsets in text_blocks(batch.column(1)):
                ids, first = encoder.encode(data, offsets)
                ids = np.insert(ids, first[1:], end_token)
                first = first + np.arange(len(first))
                sizes = np.diff(first)
                starts = before + first[:-1]
                before += len(ids)
                # Two bytes an id hold most vocabularies and halve what is stored.
                ids = ids.astype("<u2" if ids.max() < 65536 else "<u4")
                packed = [ids[a:b].tobytes() for a, b in zip(first.tolist(), first[1:].tolist())]
                doc_ids = batch.column(0).slice(rows.start, len(sizes))
                yield pa.record_batch(
                    [pa.array(np.full(len(sizes), part, np.int32)), pa.array(starts), doc_ids, pa.array(sizes), pa.array(packed, pa.binary())],
                    names=["part", "before", "doc_id", "doc_tokens", "ids"],
                )

    return scan


def _pieces(base: dict[int, int], length: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                rows = batch.slice(first, 512)
                out: list[tuple] = []
                for part, before, doc, n, packed in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                    ids = np.frombuffer(packed, "<u2" if len(packed) == 2 * n else "<u4").astype("<u4")
                    place, at = base[part] + before, 0
                    while at < n:
                        size = min(n - at, length - (place + at) % length)
                        piece = ids[at : at + size]
                        out.append((doc, at, size, zlib.crc32(piece), n, *divmod(place + at, length), piece if with_ids else None))
                        at += size
                columns = list(zip(*out, strict=True))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
                arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
                if with_ids:
                    names, arrays = [*names, "input_ids"], [*arrays, pa.array(columns[7], pa.list_(pa.int32()))]
                yield pa.record_batch(arrays, names=names)

    return cut


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    Each row is a piece: ``doc_id``, its ``start`` among the document's ids, its
    ``length`` and ``ids_crc32``, the document's ``doc_tokens``, and its place:
    ``sequence_id`` and ``offset``. ``with_ids`` adds the ids, ``input_ids``. Null
    and empty texts hold the end token alone; repeated rows are packed each. The tokenizer
    must ignore case and white space; others are refused."""
    ship_library(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    WordIds(tokenizer_json)
    tokens = pin(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _tokenise(tokenizer_json, end_token), "part int, before long, doc_id long, doc_tokens long, ids binary"
        )
    )
    totals = sorted(tuple(r) for r in tokens.groupBy("part").agg(F.sum("doc_tokens")).collect())
    starts = accumulate((n for _, n in totals), initial=0)
    base = {part: start for (part, _), start in zip(totals, starts, strict=False)}
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return tokens.mapInArrow(_pieces(base, length, with_ids), schema + ", input_ids array<int>" * with_ids)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence, ``sequence_id, input_ids``, from pieces with their ids."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "input_ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["input_ids"])).alias("input_ids"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies when all are packed to 4,096 tokens.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"), with_ids=False)
