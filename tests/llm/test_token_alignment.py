"""Token alignment against encoding each text alone and walking both sides."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from cellscope.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = (os.path.join(FOLDER, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, pairs string, row int"


def made_up_texts() -> list[str | None]:
    """Texts made up for the test, with odd spaces, marks and strings that look like special tokens."""
    rng = random.Random(4)
    bits = [*"ab'st.,!1 \n\t", "  ", "é", "ß", "中", "　", "▁", "\x00", "😀", "</s>", "<|endoftext|>", "<0x41>", "\r\n", " the", " and"]
    return [None, "", " ", "  ", "\n", "a "] + ["".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(400)] + ["word " * 9000]


def aligned_alone(text, a, b, a_bytes, b_bytes):
    """Groups as text and the links of one text."""
    if not text:
        return "", [], 0, 0
    sides = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    found, ends = [], []
    for ids, table in zip(sides, (a_bytes, b_bytes)):
        found.append(b"".join(table[i] for i in ids))
        ends.append(np.cumsum([len(table[i]) for i in ids]).tolist())
    if found != [(" " + text).encode()] * 2:
        return "", [], 0, 0
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups, links, before = [], [], 0
    for cut in cuts:
        parts = [[i for i, end in zip(ids, e) if before < end <= cut] for ids, e in zip(sides, ends)]
        groups.append("|".join(",".join(map(str, p)) for p in parts))
        links.append((parts[0][-1] << 32) | parts[1][-1])
        before = cut
    return ";".join(groups), links, *map(len, sides)


def test_against_each_text_alone(spark):
    with open(A_FILE, encoding="utf-8") as file:
        a_json = file.read()
    with open(B_FILE, "rb") as file:
        model = file.read()
    a, b = Tokenizer.from_str(a_json), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    tables = ta.Aligner(a_json, model)._bytes
    texts = made_up_texts()
    # The walk is quadratic, so the long text is checked by its counts only.
    want = [aligned_alone(t, a, b, *tables) for t in texts[:-1]]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = {r["doc_id"]: r for r in ta.with_agreement(ta.align_tokens(docs, a_json, model)).collect()}
    assert len(rows) == len(texts) and rows[len(texts) - 1]["n_groups"] == 9001

    long_links = Counter({((a.token_to_id("Ġword") << 32) | b.piece_to_id("▁word")): 9000, ((a.token_to_id("Ġ") << 32) | b.piece_to_id("▁")): 1})
    counts = sum((Counter(links) for _, links, *_ in want), long_links)
    best: dict[int, int] = {}
    for pair, n in counts.items():
        best[pair & 0xFFFFFFFF] = max(n, best.get(pair & 0xFFFFFFFF, 0))
    for i, (groups, links, n_a, n_b) in enumerate(want):
        r = rows[i]
        assert (r["groups"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (groups, n_a, n_b, len(links), len(links)), texts[i]
        assert r["count_sum"] == sum(counts[p] for p in links)
        assert r["n_best"] == sum(counts[p] == best[p & 0xFFFFFFFF] for p in links)
    assert sum(not n_a for _, _, n_a, _ in want) > 50


def test_rare_pairs_are_joined(spark, monkeypatch):
    texts = made_up_texts()[:200]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    with open(A_FILE, encoding="utf-8") as file, open(B_FILE, "rb") as model:
        aligned = ta.align_tokens(docs, file.read(), model.read())
    whole = sorted(map(tuple, ta.with_agreement(aligned).collect()))
    monkeypatch.setattr(ta, "FREQUENT_PAIRS", 20)
    assert sorted(map(tuple, ta.with_agreement(aligned).collect())) == whole


def test_ranges_with_gaps_in_common_ends():
    group_a, group_b = ta.coalesce(np.array([0, 2, 5]), np.array([2, 5, 6]), np.array([0, 3, 5]), np.array([3, 5, 6]))
    assert group_a.tolist() == [0, 0, 1] and group_b.tolist() == [0, 0, 1]
    left, right = ta.overlaps(np.array([0, 2, 5]), np.array([2, 5, 6]), np.array([0, 3, 5]), np.array([3, 5, 6]))
    assert list(zip(left.tolist(), right.tolist())) == [(0, 0), (1, 0), (1, 1), (2, 2)]


def test_no_rows(spark):
    with open(A_FILE, encoding="utf-8") as file, open(B_FILE, "rb") as model:
        aligned = ta.align_tokens(spark.createDataFrame([], SCHEMA), file.read(), model.read())
    assert ta.with_agreement(aligned).isEmpty()
