"""Quality rules as a learned decision list, in DataFrame functions only.

Sequential covering: conjunctions of thresholds on text statistics are grown, one
condition at a time, to cover documents labelled as bad; each is pruned on documents
set aside, and the covered documents leave the table before the next rule.  The list
becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.plan import evaluate_once
from tributary.llm.text import of_columns
from tributary.plans.common import run_dir, write_parquet

WORD = r"[^\x20\x09-\x0D]+"
#: Statistics per word, line or text that rules may test.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "line_length": "n_words / greatest(n_lines, 1)",
}
CUTS, MOST_RULES, MOST_CONDITIONS = 40, 8, 3
#: A rule must be right for this share of the documents that it rejects, on those set aside too.
PRECISION = 0.9
LEAST_COVER = 5

#: ``(feature, at_least, cut)``: the feature is at least the cut, or else below it.
Condition = tuple[str, bool, float]


class Count(NamedTuple):
    bad: int
    good: int

    @property
    def precision(self) -> float:
        return self.bad / max(self.bad + self.good, 1)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text of ``doc_id, text``; null counts as empty.

    ``n_words`` (runs between ASCII white space), ``word_chars`` (their code points),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with a word,
    and those equal to an earlier one) and ``n_repeat_words`` (words in 3-word windows
    that the text holds at least twice).
    """
    text = F.coalesce("text", F.lit(""))
    blank = " \t\n\x0b\x0c\r"
    rows = evaluate_once(
        of_columns(docs, "doc_id", "text"), ["doc_id"], words=F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        word_chars=F.length(F.translate(text, blank, "")).cast("long"),
        n_symbols=(F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        lines=F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, blank, "")) > 0))
    window = F.transform("words", lambda word, i: F.struct(
        F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))
    n = F.size("words")
    counts = ["doc_id", "word_chars", "n_symbols"]
    rows = evaluate_once(
        rows, counts, n_words=n.cast("long"), n_lines=F.size("lines").cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        windows=F.sort_array(F.slice(window, 1, F.greatest(n - 2, F.lit(0)))))
    counts += ["n_words", "n_lines", "n_dup_lines"]

    def same(window: Column, at: Column) -> Column:
        return F.coalesce(F.get("windows", at)["hash"] == window["hash"], F.lit(False))

    found = F.filter("windows", lambda w, i: same(w, i - 1) | same(w, i + 1))
    rows = evaluate_once(rows, counts, repeated=F.sort_array(F.transform(found, lambda w: w["at"])))
    # Windows overlap: each adds the words that the one before it does not reach.
    covered = F.aggregate("repeated", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda seen, at: F.struct(
        (seen["n"] + 3 - F.greatest(seen["end"] - at, F.lit(0))).alias("n"), (at + 3).alias("end")))
    return rows.select(*counts, covered["n"].cast("long").alias("n_repeat_words"))


def _holds(condition: Condition) -> Column:
    feature, at_least, cut = condition
    value = F.expr(FEATURES[feature])
    return value >= cut if at_least else value < cut


def _all(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & _holds(condition)
    return out


def _options(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[Condition, Count]:
    """Covered bad and good rows of every single condition, from one histogram."""
    def place(name: str) -> Column:
        value = F.expr(FEATURES[name])
        return F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: cut <= value))

    places = [F.struct(F.lit(name).alias("feature"), place(name).alias("place")) for name in cuts]
    counted = (rows.select("bad", F.inline(F.array(*places))).groupBy("feature", "place")
               .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect())
    out = {}
    for name, values in cuts.items():
        mine = [r for r in counted if r.feature == name]
        for k, cut in enumerate(values):
            for at_least in (True, False):
                side = [r for r in mine if (r.place > k) == at_least]
                out[name, at_least, cut] = Count(sum(r.bad for r in side), sum(r.good for r in side))
    return out


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> list[Condition]:
    rule, now = [], None
    while len(rule) < MOST_CONDITIONS:
        options = _options(rows.filter(_all(rule)), cuts)
        if now is None:
            sides = [options[name, side, cuts[name][0]] for name in list(cuts)[:1] for side in (True, False)]
            now = Count(sum(s.bad for s in sides), sum(s.good for s in sides))
        if not now.bad or not now.good:
            break

        def gain(c: Condition) -> float:
            new = options[c]
            return new.bad * (math.log2(new.precision) - math.log2(now.precision)) if new.bad >= LEAST_COVER else 0.0
        best = max(options, key=gain)
        if gain(best) <= 0:
            break
        rule, now = [*rule, best], options[best]
    return rule


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Rules that reject, in order, from :func:`text_statistics` rows with ``doc_id`` and ``bad``.

    A third of the rows, by a hash of the id, is set aside for pruning.  Without bad or
    without good rows there are no rules.
    """
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    points = labelled.agg(*[F.percentile_approx(F.expr(e), [k / CUTS for k in range(1, CUTS)] + [.99, .995], 10_000).alias(name)
                            for name, e in FEATURES.items()]).first()
    if points["n_words"] is None:
        return []
    cuts = {name: sorted(set(points[name])) for name in FEATURES}
    rules, left = [], labelled
    while len(rules) < MOST_RULES:
        rule = _grow(left.filter(~aside), cuts)
        if not rule:
            break
        heads = [rule[:k] for k in range(1, len(rule) + 1)]
        seen = left.filter(aside).agg(*[F.count_if(_all(h) & (F.col("bad") == bad)) for h in heads for bad in (True, False)]).first()
        counts = [Count(*seen[2 * k:2 * k + 2]) for k in range(len(heads))]
        best = max(range(len(heads)), key=lambda k: (counts[k].bad - counts[k].good) / max(counts[k].bad + counts[k].good, 1))
        if counts[best].precision < PRECISION or counts[best].bad < LEAST_COVER:
            break
        rules.append(heads[best])
        left = left.filter(~_all(heads[best]))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one expression: false where a rule rejects, else true."""
    out = F
    for rule in rules:
        out = out.when(_all(rule), False)
    return out.otherwise(True) if rules else F.lit(True)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``.

    Reads ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (0 is bad).
    Texts of fewer than 50 words, or with more than half of the words in repeated
    windows, fail the base rule; others are kept unless a learned rule rejects them.
    """
    rows = write_parquet(text_statistics(docs), f"{run_dir(docs.sparkSession, 'quality')}/statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    marked = of_columns(labels, "doc_id", "quality").dropna().dropDuplicates(["doc_id"])
    labelled = rows.filter(~failed).join(marked, "doc_id").withColumn("bad", F.col("quality") == 0)
    labelled = write_parquet(labelled.drop("quality"), run_dir(docs.sparkSession, "quality-labels"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(learn_rules(labelled)))
