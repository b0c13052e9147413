"""Find licence statements in texts with ordered signature rules.

Everything is a DataFrame expression. A cheap test for a few keywords decides
whether a text is looked at more closely; each rule then has a keyword of its own
before its pattern runs. Detections are settled by their intervals: one that lies
inside another is suppressed, and of two equal ones the earlier rule stands.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.license_rules import GATE, rules
from cellscope.sources.tables import read_table

#: Phrases that always count, by label.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _count(text: Column, part: str) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)).cast("long")


def _detections(words: Column) -> Column:
    """Every match of every rule: start, end (negative, so that longer ones sort
    first), the rule's rank and its label."""
    table = F.array(
        *[F.struct(F.lit(i).alias("rank"), F.lit(a).alias("label"), F.lit(k).alias("keyword"), F.lit(rf"(?<= )(?:{p})(?= )").alias("pattern")) for i, (a, k, p) in enumerate(rules())]
    )

    def places(rule: Column) -> Column:
        between = F.transform(F.split(words, rule["pattern"], -1), lambda x: F.length(x))
        found = F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), lambda x: F.length(x))
        steps = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("size"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int,rank:int,label:string>>").alias("all"))

        def step(a: Column, x: Column) -> Column:
            first, last = a["at"] + x["gap"], a["at"] + x["gap"] + x["size"]
            place = F.struct(first.alias("start"), (-last).alias("stop"), rule["rank"].alias("rank"), rule["label"].alias("label"))
            return F.struct(last.alias("at"), F.concat(a["all"], F.array(place)).alias("all"))

        return F.aggregate(steps, start, step, lambda a: a["all"])

    return F.flatten(F.transform(F.filter(table, lambda r: F.contains(words, r["keyword"])), places))


def _standing(found: Column) -> Column:
    """Labels of detections inside no other, and how many there are. In order of
    start, longest first, a detection is inside another if one before ends no sooner."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n"), F.array().cast("array<string>").alias("labels"))

    def step(a: Column, x: Column) -> Column:
        grown = F.struct(
            (-x["stop"]).alias("reach"), (a["n"] + 1).alias("n"), F.array_union(a["labels"], F.array(x["label"])).alias("labels")
        )
        return F.when(-x["stop"] > a["reach"], grown).otherwise(a)

    return F.aggregate(F.sort_array(found), start, step)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of each text.

    ``n_words`` counts words (runs of digits, letters a-z in any case, and characters
    beyond ASCII). ``n_base`` counts the places of the fixed phrases, ``first_word`` and
    ``last_word`` are where the first and last of them start, null if there are none.
    ``base_labels`` are theirs, ``labels`` also hold those of the rules; both are
    sorted and joined by commas. ``score`` grows with the number of statements from
    0 (none) towards 1. A null text counts as empty."""
    lower = F.lower(F.coalesce("text", F.lit("")))
    words = docs.select("doc_id", F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, _BREAKS, " ")), F.lit(" ")).alias("words"))
    words = words.withColumn("n_words", F.when(F.length("words") <= 2, F.lit(0)).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) - 1).cast("long"))
    gated = words.withColumn("near", F.when(reduce(or_, [F.contains("words", F.lit(k)) for k in GATE]), F.col("words")))
    # With two spaces between words, neighbouring phrases share none.
    apart = gated.withColumn("apart", F.replace("near", F.lit(" "), F.lit("  ")))
    counted, firsts, lasts, labels = [], [], [], []
    for label, phrase in PHRASES.items():
        part = f" {phrase.replace(' ', '  ')} "
        n = F.coalesce(_count(F.col("apart"), part), F.lit(0))
        spaces = lambda x: ((F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))) / 2).cast("long")
        before, after = F.substring_index("apart", part, 1), F.substring_index("apart", part, -1)
        counted.append(n)
        firsts.append(F.when(n > 0, spaces(before)))
        lasts.append(F.when(n > 0, F.col("n_words") - spaces(after) - len(phrase.split())))
        labels.append(F.when(n > 0, F.lit(label)))
    found = apart.select(
        "doc_id",
        "n_words",
        sum(counted[1:], counted[0]).alias("n_base"),
        F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"),
        F.array_sort(F.array_compact(F.array(*labels))).alias("base"),
        F.when(F.col("near").isNotNull(), _standing(_detections(F.col("near")))).alias("rules"),
    )
    none = F.array().cast("array<string>")
    every = F.array_sort(F.array_union("base", F.coalesce("rules.labels", none)))
    n = F.greatest(F.coalesce("rules.n", F.lit(0)).cast("long"), F.col("n_base"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        (1 - F.pow(F.lit(2.0), -n)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
