"""Corpus operators against brute force and round trips, on small rows made up here.

The texts hold nulls, blanks, repeated rows, copies and clashing columns on purpose.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellscope.llm import byte_bpe, language_id, license_rules, license_scan, near_dups, packing, preference_format
from cellscope.llm import quality_rules, substring_dedup, token_counts, vector_search
from cellscope.llm.wordscan import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts():
    draw = random.Random(7)
    say = lambda n: " ".join(draw.choice(["la", "rem", "Os", "dolor", "sit\n", "é", "x1", "amet,"]) + str(draw.randint(0, 60)) for _ in range(n))
    passage, base = say(60), say(120)
    near = base.replace("la", "LA", 3)
    rows = [None, "", "   \n", "one", "!!! 123", say(34), say(35), passage, f"{say(20)} {passage} {say(9)}"]
    rows += [base, base, near, base + " more", "a " * 200, f"{passage}\n{passage}", say(9000)]
    return list(enumerate(rows)) + [(9, base)]


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(made_texts(), "doc_id long, text string")
    return frame.withColumn("n_words", F.lit("other")).withColumn("score", F.lit("other")).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


@pytest.mark.parametrize("sample", [0, 6, 4000])
def test_removed_passages_equal_brute_force(docs, sample):
    split = [(i, WORD.findall(t or "")) for i, t in made_texts()]
    seen = collections.Counter(tuple(w[k : k + 35]) for _, w in split for k in range(len(w) - 34))
    want = []
    for i, w in split:
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - 34):
            gone[k : k + 35] |= seen[tuple(w[k : k + 35])] > 1
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        want.append((i, len(w), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest()))
    assert rows(substring_dedup.remove_repeats(docs, sample=sample, digest_only=True)) == sorted(want, key=repr)


def test_removing_passages_keeps_columns_of_any_name(spark):
    passage = " ".join(f"w{i}" for i in range(35))
    docs = spark.createDataFrame([(1, f"a {passage}\nz", 5), (2, passage, None), (3, None, 7)], "doc_id int, text string, _places int")
    found = substring_dedup.remove_repeats(docs.withColumn("_id", F.lit("x")))
    assert rows(found) == sorted([(1, "a z", 5, "x", 37, 35), (2, "", None, "x", 35, 35), (3, None, 7, "x", 0, 0)], key=repr)


@pytest.mark.parametrize("kept_bits", [0xFFFFFFFF, 0xFFFFFFFF << 32])
def test_windows_equal_in_half_their_hash_stay(monkeypatch, kept_bits):
    whole = substring_dedup.window_hashes
    monkeypatch.setattr(substring_dedup, "window_hashes", lambda h, size: whole(h, size) & np.uint64(kept_bits))
    draw = random.Random(4)
    middle = " ".join(f"m{draw.random()}" for _ in range(34))
    texts = pa.array([f"a {middle}", f"b {middle}", f"a {middle}", f"{middle} c"])
    numbers = pa.array(range(4), pa.int64())
    batch = pa.record_batch([numbers, numbers, texts], names=["id", "text_key", "text"])
    none = np.zeros(0, np.uint64)
    found = pa.Table.from_batches(substring_dedup._stretches(35, none, none)(iter([batch])))
    # One anchor for all, as texts have that share a frequent phrase.
    found = found.set_column(0, "anchor", pa.array([1] * len(found), pa.int64())).combine_chunks()
    repeated = pa.Table.from_batches(substring_dedup._repeats(iter(found.to_batches())))
    assert sorted(repeated["id"].to_pylist()) == [0, 2]


def test_removal_keeps_other_columns_and_layout(docs, none):
    out = substring_dedup.remove_repeats(docs)
    assert set(out.columns) == {"doc_id", "text", "score", "n_words", "n_removed"}
    texts = {r["doc_id"]: r["text"] for r in out.collect()}
    assert texts[0] is None and texts[2] == "   \n" and texts[5] == dict(made_texts())[5]
    assert substring_dedup.remove_repeats(none).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(docs, none, percent):
    sets, parent = [], {i: i for i, _ in made_texts()}
    for i, text in made_texts():
        w = WORD.findall((text or "").lower())
        sets.append((i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= percent * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    want = sorted(((i, len(s), parent[i], parent[i] == i) for i, s in sets), key=repr)
    assert rows(near_dups.near_duplicates(docs, percent=percent)) == want
    assert near_dups.near_duplicates(none).count() == 0


def test_language_of_held_out_texts(spark, none):
    draw = random.Random(5)
    words = {"aa": ["the", "and", "which", "thing"], "bb": ["der", "und", "nicht", "schön"], "cc": ["que", "está", "los", "niño"]}
    made = [(i, " ".join(draw.choices(words[k], k=20)), k) for i, k in enumerate(list(words) * 60)]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language_id.train_language_model(frame.where("doc_id < 120"))
    found = language_id.identify_language(frame.where("doc_id >= 120"), model)
    assert found.where("lang = lang_pred and accepted and score between 0 and 1").count() == 60
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "ß")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language_id.identify_language(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]
    assert language_id.train_language_model(none.withColumn("lang", F.lit("aa"))) is None
    assert language_id.identify_language(odd, None).where("accepted").count() == 0


@pytest.mark.parametrize("known", [["aa"], ["aa", "bb"], ["aa", "bb", "cc"]])
def test_texts_in_no_known_language_are_rejected(spark, known):
    draw = random.Random(6)
    words = {"aa": ["the", "and", "which", "thing"], "bb": ["der", "und", "nicht", "schön"], "cc": ["que", "está", "los", "niño"]}
    words["dd"] = ["olen", "kyllä", "mutta", "hyvää"]
    made = [(i, " ".join(draw.choices(words[k], k=20)), k) for i, k in enumerate(list(words) * 60)]
    # Letters in no order, made up for this test.
    made += [(240 + i, " ".join("".join(draw.choices("bcdfghjkpqvwxz", k=6)) for _ in range(20)), "none") for i in range(20)]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language_id.train_language_model(frame.where(F.col("lang").isin(known) & (F.col("doc_id") < 160)))
    found = language_id.identify_language(frame.where("doc_id >= 160"), model)
    assert {r["lang"] for r in found.where("accepted").collect()} == set(known)
    assert found.where(F.col("lang").isin(known) & ~F.col("accepted")).count() == 0
    assert found.where("lang in ('dd', 'none') and accepted").count() == 0


def test_quality_statistics_and_rules(spark, docs, none):
    want = []
    for i, text in made_texts():
        w = WORD.findall(text or "")
        seen = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        again = {k + o for k in range(len(w) - 4) if seen[tuple(w[k : k + 5])] > 1 for o in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)))
    found = quality_rules.text_statistics(docs)
    assert rows(found.select(*found.columns[:6])) == sorted(want, key=repr)
    made = [(i, ("w%d " * 30 % tuple(range(i, i + 30))) + "# " * (20 * (i % 2))) for i in range(200)]
    texts = spark.createDataFrame(made, "doc_id long, text string")
    labels = texts.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    judged = quality_rules.judge_quality(texts, labels.where("doc_id < 120")).where("doc_id >= 120")
    assert judged.where("(doc_id % 2 = 0) = (rule = 0)").count() == 80
    assert quality_rules.judge_quality(none, labels).count() == 0


def test_packing_round_trip(docs, none):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(file)
    pieces = packing.pack_documents(docs, file, length=64)
    line = [r for r in pieces.orderBy("sequence_id", "offset").collect()]
    assert [r["sequence_id"] * 64 + r["offset"] for r in line] == [sum(x["length"] for x in line[:k]) for k in range(len(line))]
    texts = collections.Counter(tuple(whole.encode(t or "", add_special_tokens=False).ids + [2]) for _, t in made_texts())
    got, ids = collections.Counter(), []
    for r in line:
        ids = [] if r["start"] == 0 else ids
        ids += r["input_ids"]
        if len(ids) == r["doc_tokens"]:
            got[tuple(ids)] += 1
    assert got == texts
    assert {len(r["input_ids"]) for r in packing.packed_sequences(pieces).orderBy("sequence_id").collect()[:-1]} == {64}
    assert packing.pack_documents(none, file).count() == 0


def test_packing_encodes_a_word_once_in_a_process(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    texts = pa.array(["Cells, cells and a slide.", "", "a slide. And"])
    ((_, data, offsets),) = text_blocks(texts)
    ids, first = packing.word_ids(tokenizer_json).encode(data, offsets)
    whole = Tokenizer.from_str(tokenizer_json).encode_batch(texts.to_pylist(), add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in pairwise(first)] == [e.ids for e in whole]
    monkeypatch.setattr(packing.WordIds, "_encode", None)
    again, _ = packing.word_ids(str(tokenizer_json.encode(), "utf-8")).encode(data, offsets)
    assert again.tolist() == ids.tolist()


def test_byte_bpe_equals_tiktoken_and_decodes(spark, none):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = random.Random(3)
    long_word = "".join(letters.choice("etaoin") for _ in range(20_000))
    made = [(0, None), (1, ""), (2, "it's  a\n\n test  ünï 漢字🙂 zzzzqxj12345"), (3, "a" * 70 + " !!??" + " " * 90), (4, long_word)]
    made += [(4, long_word), *((10 + i, t) for i, t in made_texts())]
    frame = spark.createDataFrame(made, "doc_id long, text string").withColumn("ids", F.lit("other"))
    found = byte_bpe.decode(byte_bpe.encode(frame, ranks), ranks).collect()
    line = lambda r: (r["doc_id"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"]))
    whole = [(i, own.encode_ordinary(t or ""), (t or "").encode()) for i, t in made]
    assert sorted(map(line, found)) == sorted((i, len(ids), ids, text) for i, ids, text in whole)
    assert byte_bpe.decode(byte_bpe.encode(none, ranks), ranks).count() == 0


def test_edited_counts_equal_full_counts(spark):
    draw, count = random.Random(1), lambda piece: len(piece.encode()) // 2 + 1
    say = lambda n: "".join(draw.choice(["a", "'s", "'", "re", " ", "  ", "\n", "!", "é", "12"]) for _ in range(n))
    for _ in range(500):
        tree = token_counts.TokenTree(say(draw.randint(0, 15)), count)
        for _ in range(4):
            tree.replace(draw.randint(0, 20), draw.randint(0, 4), say(draw.randint(0, 3)))
            assert tree.tokens == sum(map(count, token_counts._CUT.findall(tree.text)))


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    made = [(i, [float(x) for x in draw.normal(0, 0.2, 8)]) for i in range(300)]
    made += [(300, made[0][1]), (301, None), (302, []), (303, [None] * 8), (304, [float("nan")] * 8), (305, [1.0] * 3)]
    frame = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    x = np.floor(1024 * np.array([v for i, v in made[:301]]))
    want = []
    for q in range(0, 301, 50):
        best = [j for j in np.lexsort((np.arange(301), -(x @ x[q]))) if j != q][:10]
        want += [(q, k + 1, int(j), int(x[q] @ x[j])) for k, j in enumerate(best)]
    assert rows(vector_search.top_k(frame, frame.where("vec_id % 50 = 0"))) == sorted(want, key=repr)
    assert vector_search.top_k(frame.where("false"), frame).count() == 0


def test_top_k_answers_every_vector_length(spark):
    made = [(i, [float(i), 1.0, 2.0]) for i in range(6)] + [(10 + i, [1.0, float(i)]) for i in range(3)]
    frame = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    found = vector_search.top_k(frame, frame.where("vec_id in (1, 11)"), k=2, scale=1)
    assert rows(found) == [(1, 1, 5, 10), (1, 2, 4, 9), (11, 1, 12, 3), (11, 2, 10, 1)]


def test_licence_phrases_and_rules(spark, none):
    made = [
        (1, "MIT License MIT License, CC BY-SA 4.0"), (2, None), (3, "GNU General Public License v3"), (4, "mit licensed"),
        (5, "GNU Lesser General Public License, version 2.1"),
    ]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert tuple(found[1])[1:7] == (9, 3, 0, 4, "cc-by,mit", "cc-by,cc-by-sa-4.0,mit")
    assert tuple(found[2])[1:] == (0, 0, None, None, "", "", 0.0)
    assert found[3]["labels"] == "gpl,gpl-3" and found[4]["n_base"] == 0 and found[5]["labels"] == "lgpl-2.1"
    assert license_scan.scan_licenses(none).count() == 0


def test_licence_statements_of_every_kind(spark):
    made = [
        ("GPLv3", "gpl-3"), ("LGPLv2.1", "lgpl-2.1"), ("AGPLv3", "agpl-3"), ("GNU GPLv2.", "gpl-2"), ("GPL3", "gpl-3"), ("GFDLv1.3", "gfdl-1.3"),
        ("MPLv2.0", "mpl-2.0"), ("EPLv1", "epl-1.0"), ("EUPLv1.2", "eupl-1.2"), ("CDDLv1.0", "cddl-1.0"), ("OFLv1.1", "ofl-1.1"), ("ODbLv1.0", "odbl-1.0"),
        ("Apache2", "apache-2.0"), ("ASL 2.0", "apache-2.0"), ("BSD3", "bsd-3-clause"), ("MIT licensed", "mit"), ("License: MIT", "mit"),
        ("License: Apache-2.0", "apache-2.0"), ("GPL-2.0-or-later", "gpl-2.0-or-later"), ("GPL v3 or any later version", "gpl-3-or-later"),
        ("LGPL version 2.1 or later", "lgpl-2.1-or-later"), ("GNU Affero General Public License v3 or later", "agpl-3-or-later"),
        ("GNU Free Documentation License, Version 1.2 or any later version", "gfdl-1.2-or-later"),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", "apache-2.0,mit"), ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2.0"),
        ("You may not use this file except in compliance with the License.", "apache"),
        ("shall be included in\nall copies or substantial portions", ""),
        ("Redistributions of source code must retain the above copyright notice", "bsd"),
        ("with or without fee", ""), ("A fair license, for Ruby and JSON", ""), ("license fair use", ""), ("gplv3x", ""),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
        ("https://creativecommons.org/publicdomain/zero/1.0/", "cc0"), ("https://www.gnu.org/copyleft/lesser.html", "lgpl"),
        ("under the same terms as Perl itself", "artistic"), ("The Software shall be used for Good, not Evil.", "json"),
    ]
    made += [(f"SPDX-License-Identifier: {short.replace(' ', '-')}", label) for label, short in license_rules.IDENTIFIERS]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(made)], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"].split(",") for r in license_scan.scan_licenses(frame).collect()}
    # The fixed phrase "cc by" adds its own label.
    wrong = [(made[i], x) for i, x in found.items() if set(x) - {"cc-by"} != set(made[i][1].split(",")) - {"cc-by"}]
    assert wrong == []


def test_preferences_share_one_prompt(spark):
    ask, good, bad = ("user", "q"), ("assistant", "yes"), ("assistant", None)
    made = [(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [ask]), (4, [ask, good], [ask])]
    turns = "array<struct<role:string,text:string>>"
    frame = spark.createDataFrame(made, f"id long, chosen {turns}, rejected {turns}").withColumn("prompt", F.lit("old"))
    found = {r["id"]: r for r in preference_format.format_preferences(frame).collect()}
    assert found[1]["prompt"] == found[2]["prompt"] == found[4]["prompt"] == "<|user|>\nq<|end|>\n" and found[3]["prompt"] == ""
    assert [tuple(p) for p in found[1]["chosen_parts"]] == [("<|assistant|>\n", False), ("yes<|end|>\n", True)]
    assert found[2]["chosen_parts"] == [] and len(found[4]["chosen_parts"]) == 2 and found[4]["rejected_parts"] == []
