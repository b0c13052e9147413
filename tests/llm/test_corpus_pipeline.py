"""The corpus pipeline on small tables made up here."""

from __future__ import annotations

import collections
import random

import corpus_pipeline


def test_repeated_rows_are_kept_once(spark, tmp_path):
    draw = random.Random(8)
    words = {k: ["".join(draw.choices(letters, k=5)) for _ in range(300)] for k, letters in {"aa": "abcdefg", "bb": "mnopqrs"}.items()}
    made = [(i, " ".join(draw.choices(words[k], k=80)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    copies = [made[3], (None, made[4][1], "aa"), (None, made[5][1], "bb"), (None, made[5][1], "bb")]
    alone = (None, " ".join(draw.choices(words["aa"], k=90)), "aa")
    short = (None, " ".join(words["aa"][:4]), "aa")
    table = spark.createDataFrame([*made, *copies, alone, short], "doc_id long, text string, lang string")
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id", "offset").collect()
    texts = collections.defaultdict(list)
    number = -1
    for r in found:
        number += r["start"] == 0
        texts[number] += r["input_ids"]
    seen = collections.Counter(map(tuple, texts.values()))
    assert len(texts) == len(made) + 1 and set(seen.values()) == {1}
