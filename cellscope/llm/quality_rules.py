"""Quality filtering by a learned decision list over text statistics.

The statistics are DataFrame expressions over whole texts. From those of a
bounded sample of labelled texts, sequential covering learns rules that reject:
grow a conjunction of thresholds by information gain, prune it on rows set
aside, keep it if it is precise enough, remove what it covers and go on. The
list becomes one ordered Spark conditional that anybody can read.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.sampling import hash_sample
from cellscope.sources.storage import pin
from cellscope.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS, CAPITALS = "[#*$%&|<>]", "[A-Z]"
WINDOW = 5
SAMPLE_ROWS = 20_000
MAX_RULES, MAX_TERMS, MAX_THRESHOLDS = 12, 4, 64
LEAST_PRECISION, LEAST_COVERED = 0.9, 5

#: What the rules may test; all are shares, so that neither length nor language decides.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "echo_share": "n_echo_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeat_words(hashes: Column, n: Column) -> Column:
    """Words in windows that occur twice or more among the windows of one text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            last = F.size(s) - 1
            same = lambda x, j: F.get(s, j)["w"] == x["w"]
            return F.filter(
                s, lambda x, j: F.when(j > 0, same(x, j - 1)).otherwise(False) | F.when(j < last, same(x, j + 1)).otherwise(False)
            )

        places = F.sort_array(F.transform(_let(placed, repeated), lambda x: x["i"]))
        # Each window adds the words that lie past the end of the one before.
        total = F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, p: F.struct((a["n"] + F.least(p - a["last"], F.lit(WINDOW))).alias("n"), p.alias("last")),
            lambda a: a["n"],
        )
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(total)

    window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
    windows = F.transform(F.sequence(F.lit(0), n - WINDOW), window)
    return F.when(n < WINDOW, F.lit(0)).otherwise(_let(windows, covered))


def text_statistics(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``doc_id`` and the counts that quality rules read, for every whole text. The
    column ``key``, if given, comes last.

    Words are runs of anything but space and the characters 9 to 13. A null text
    counts as empty: no words, and zero everywhere."""
    text = F.coalesce("text", F.lit(""))
    solid = lambda line: F.length(F.translate(line, SPACE, "")) > 0
    echo = lambda h, i: F.when(i > 0, F.get(F.col("hashes"), i - 1) == h).otherwise(False)
    carried = [key] if key else []
    words = docs.select(
        "doc_id",
        *carried,
        text.alias("body"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), solid).alias("lines"),
    )
    hashed = words.withColumns(
        {"hashes": F.transform("words", lambda w: F.xxhash64(w)), "word_chars": F.length(F.array_join("words", ""))}
    )
    return hashed.select(
        "doc_id",
        F.size("hashes").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _let(F.col("hashes"), lambda h: _repeat_words(h, F.size(h))).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("hashes", echo)).cast("long").alias("n_echo_words"),
        F.regexp_count("body", F.lit(CAPITALS)).cast("long").alias("n_capitals"),
        *carried,
    )


class Term(NamedTuple):
    """One threshold: ``feature >= value`` if ``above``, else ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        x = columns[self.feature]
        return x >= self.value if self.above else x <= self.value

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>=' if self.above else '<='} {self.value!r}D"


Rule = tuple[Term, ...]


def _covers(rule: Rule, columns: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, dtype=bool)
    for term in rule:
        hit &= term.holds(columns)
    return hit


def _grow(columns: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    rule: Rule = ()
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < MAX_TERMS and bad[inside].any() and not bad[inside].all():
        base = np.log2(bad[inside].mean())
        best, chosen = 1e-9, None
        for feature, x in columns.items():
            cuts = np.unique(np.quantile(x[inside & bad], np.linspace(0, 1, MAX_THRESHOLDS), method="nearest"))
            for above in (True, False):
                for value in cuts:
                    hit = inside & (x >= value if above else x <= value)
                    p, n = int((hit & bad).sum()), int(hit.sum())
                    if p >= LEAST_COVERED and (gain := p * (np.log2(p / n) - base)) > best:
                        best, chosen = gain, Term(feature, above, float(value))
        if chosen is None:
            break
        rule = (*rule, chosen)
        inside &= chosen.holds(columns)
    return rule


def _worth(rule: Rule, columns: dict[str, np.ndarray], bad: np.ndarray) -> float:
    hit = _covers(rule, columns, len(bad))
    p, n = int((hit & bad).sum()), int((hit & ~bad).sum())
    return (p - n) / (p + n) if p + n else -1.0


def learn_rules(columns: dict[str, np.ndarray], bad: np.ndarray, seed: int = 3) -> list[Rule]:
    """Ordered rejecting rules from feature columns and labels (true: bad)."""
    aside = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    part = lambda keep: ({c: x[keep] for c, x in columns.items()}, bad[keep])
    left, rules = np.ones(len(bad), dtype=bool), []
    while len(rules) < MAX_RULES and (left & bad & ~aside).sum() >= LEAST_COVERED:
        rule = _grow(*part(left & ~aside))
        while len(rule) > 1 and _worth(rule[:-1], *part(left & aside)) >= _worth(rule, *part(left & aside)):
            rule = rule[:-1]
        hit = left & _covers(rule, columns, len(bad))
        if not rule or hit.sum() < LEAST_COVERED or bad[hit].mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rule_verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a row of statistics, or 0."""
    verdict = None
    for number, rule in enumerate(rules, 1):
        test = F.expr(" AND ".join(term.sql() for term in rule))
        verdict = F.when(test, F.lit(number)) if verdict is None else verdict.when(test, F.lit(number))
    return F.lit(0) if verdict is None else verdict.otherwise(F.lit(0))


def fit_quality_rules(statistics: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from ``labels`` (``doc_id, quality``: 1 good, 0 bad) on at most
    ``sample`` rows chosen by a hash of ``doc_id``. No labels, no rules."""
    labelled = statistics.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    rows = (
        hash_sample(labelled, sample, "doc_id")
        .select(*[F.expr(f"cast({sql} as double)").alias(name) for name, sql in FEATURES.items()], "quality")
        .collect()
    )
    if not rows:
        return []
    table = np.array([tuple(r) for r in rows], dtype=float)
    return learn_rules({name: table[:, i] for i, name in enumerate(FEATURES)}, table[:, -1] == 0)


def judge_quality(docs: DataFrame, labels: DataFrame, key: str | None = None) -> DataFrame:
    """Statistics of each text with ``base_failed`` (under ten words, or over a
    fifth of them in repeated runs of five), ``rule`` (the first learned rule that
    rejects it, 0 for none) and ``kept`` (neither applies). ``key`` names a column that
    tells rows apart where ``doc_id`` does not; it passes through."""
    statistics = pin(text_statistics(docs, key))
    rules = fit_quality_rules(statistics, labels)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return statistics.withColumns({"base_failed": failed, "rule": rule_verdict(rules)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0)
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document, learned from the labelled ones."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "rule")
