"""The tree of shared beginnings against one that lists every beginning of every conversation."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from cellscope.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, key int"


@pytest.fixture(params=[True, False], ids=["few slices", "many slices"])
def slices(spark, request):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, str(request.param))
    yield
    spark.conf.unset(name)


def every_beginning(conversations):
    members = defaultdict(list)
    for conv, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or []]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((conv, d == len(turns)))
    children = Counter(path[:-1] for path in members if path)
    saved, leaves = Counter(), Counter()
    for path, found in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            saved[path[:d]] += (len(found) - 1) * words
            leaves[path[:d]] += not children[path]
    least = {path: min(conv for conv, _ in found) for path, found in members.items()}
    for path, found in members.items():
        ends = ",".join(map(str, sorted(conv for conv, ends_here in found if ends_here)))
        yield (
            least[path], len(path), least[path[:-1]] if path else None, len(found), children[path], leaves[path],
            saved[path], hashlib.sha256(ends.encode()).hexdigest(),
        )


def check(spark, conversations):
    rows = [(conv, turns, "clash", 1) for conv, turns in conversations]
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(every_beginning(conversations), key=str)


def test_made_up_conversations(spark, slices):
    rng = random.Random(5)
    words = ["yes", "no  no", "", None, "what is it"]
    some = [(i, [(rng.choice("ua"), rng.choice(words)) for _ in range(rng.randrange(6))]) for i in range(9, 150)]
    copies = [(i, [("u", "same"), ("a", "again and again"), ("u", "end")]) for i in range(1000, 1060)]
    check(spark, some + copies + [(7, None), (7, []), (5, [("u", "x")] * 60)])


def test_only_empty_conversations(spark):
    check(spark, [(3, []), (2, None)])


def test_rows_without_number_and_no_rows(spark):
    assert prefix_tree(spark.createDataFrame([(None, [("u", "hello")], "", 0)], SCHEMA)).isEmpty()
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).isEmpty()
