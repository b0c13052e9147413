"""Links between texts by parity sketches against comparing every pair."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from cellscope.llm import parity_join
from cellscope.llm.parity_join import similar_texts
from cellscope.llm.shingles import pack_texts, sets_of

SCHEMA = "doc_id long, text string, class_id string, key int"


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)) if words else frozenset()


def every_pair(docs, percent: int, width: int):
    sets = [shingles(text, width) for _, text in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = [min(docs[j][0] for j, h in enumerate(group) if h == g) for g in group]
    return sorted((docs[i][0], len(sets[i]), least[i]) for i in range(len(docs)))


def made_up_texts(rng):
    """Texts made up for the test: some are others with a few words changed, many times over."""
    texts = [None, "", " \n\t", "one", "ONE", "one two", "é É"]
    for size in (4, 11, 12, 40, 120, 127, 130, 260, 900):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts.append(" ".join(base))
        for changes in (0, 1, 1, 2, 2, 3, 4, 6, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy + ["more"] * rng.randrange(3)))
    shared = " ".join(f"line{i}" for i in range(30))
    texts += [f"{shared} {rng.random()} {rng.random()} {rng.random()}" for _ in range(25)]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 2)])
def test_components(spark, percent, width):
    docs = made_up_texts(random.Random(percent))
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], SCHEMA).repartition(5)
    found = sorted(map(tuple, similar_texts(table, percent, width).collect()))
    assert found == every_pair(docs, percent, width)
    assert len({c for _, _, c in found}) < len(docs) - 20


def test_repeated_and_missing_numbers(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (9, "A b c D"), (8, "z")]
    found = similar_texts(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [(4, 2, 4), (4, 2, 4), (8, 1, 8), (9, 2, 4), (None, 2, None)]


def test_no_rows(spark):
    assert similar_texts(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_packed_texts_are_smaller_and_keep_their_sets():
    texts = [None, "", "one", "Été à la mer " * 50, " ".join(f"word{i % 90}" for i in range(900))]
    batch = pa.record_batch({"doc_id": pa.array(range(5), pa.int64()), "text": pa.array(texts)})
    (packed,) = pack_texts(iter([batch]))
    assert 3 * packed.nbytes < batch.nbytes
    assert list(sets_of(3)(iter([packed]))) == list(sets_of(3)(iter([batch])))


def test_block_keys_are_shuffled_once_a_pass(spark, monkeypatch, capsys):
    def shown(table):
        table.explain()
        return pin(table)

    pin = parity_join.pin
    monkeypatch.setattr(parity_join, "pin", shown)
    # Sets 1 and 2 agree in all blocks of band 4, set 3 in none.
    keys = {1: [4 + 64 * i for i in range(6)], 2: [4 + 64 * i for i in range(6)], 3: [4 + 64 * i for i in range(9, 15)]}
    first = spark.createDataFrame([(i, 20, k) for i, k in keys.items()], "class_id long, n_shingles long, keys array<long>")
    met = parity_join._meeting_blocks(first, 90).collect()
    assert {(row.class_id, row.times) for row in met} == {(1, 2), (2, 2)}
    assert capsys.readouterr().out.count("hashpartitioning(key") == 2
