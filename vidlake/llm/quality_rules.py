"""Quality rules: an ordered list of threshold conjunctions learned from labelled text statistics.

Sequential covering (as in RIPPER): grow a rule one threshold at a time by
information gain on one part of the labelled rows, prune it on the rest, drop
what it covers and go on. Every growth step is one small aggregation in Spark
that counts good and bad rows per feature and threshold bin; the driver only
sees those counts, so all labelled rows take part. The learned list is a plain
Spark ``CASE WHEN`` expression. Everything is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, functions as F

from vidlake.llm.common import saved, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long).

    n_repeat_words counts the words inside three-word windows that occur at
    least twice in the text. Each window becomes one number, its hash above its
    position, so equal windows are neighbours after sorting and keep their
    positions. Null and empty texts have zeros. Columns of these names already
    in ``docs`` are replaced.
    """
    bits = F.length(F.bin("n_words"))  # enough for any position in the text

    def window(i: Column) -> Column:
        key = F.xxhash64(*[F.get("_hashes", i + k) for k in range(3)])
        return F.call_function("shiftleft", key, bits).bitwiseOR(i.cast("long"))

    def key_of(x: Column) -> Column:
        return F.call_function("shiftright", x, bits)

    def repeated(x: Column, i: Column) -> Column:
        return (key_of(F.get("_windows", i - 1)) == key_of(x)) | (key_of(F.get("_windows", i + 1)) == key_of(x))

    def covered(x: Column) -> Column:
        at = x - F.call_function("shiftleft", key_of(x), bits)
        return F.array(at, at + 1, at + 2)

    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    with_words = docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
    measured = with_words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")
    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.col("n_words").cast("int") - 3), window))
    in_repeats = F.size(F.array_distinct(F.flatten(F.transform("_windows", covered))))
    return (measured
            .withColumn("_windows", F.when(F.col("n_words") >= 3, windows).otherwise(F.array().cast("array<bigint>")))
            .withColumn("_windows", F.filter("_windows", repeated))
            .withColumn("n_repeat_words", in_repeats.cast("long"))
            .drop("_windows", "_hashes"))


def base_failed() -> Column:
    """The fixed rules: too few words, or over half of them repeated."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def features() -> dict[str, Column]:
    """The numbers that learned rules may test, each defined for every row."""
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_chars": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "repeated_share": F.col("n_repeat_words") / n,
        "dup_lines_per_100_words": 100 * F.col("n_dup_lines") / n,
    }


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        feature = features()[self.feature]
        return feature > self.value if self.above else feature <= self.value


Rule = tuple[Threshold, ...]


def _all(rule: Rule) -> Column:
    out = F.lit(True)
    for test in rule:
        out = out & test.column()
    return out


def rejected_by(rules: list[Rule]) -> Column:
    """The 1-based number of the first rule that rejects a row, else null."""
    if not rules:
        return F.lit(None).cast("int")
    out = F.when(_all(rules[0]), F.lit(1))
    for k, rule in enumerate(rules[1:], 2):
        out = out.when(_all(rule), F.lit(k))
    return out


def _gain(bad: float, good: float, bad0: float, good0: float) -> float:
    """FOIL's information gain of narrowing a rule from (bad0, good0) to (bad, good)."""
    if bad <= 0:
        return 0.0
    return bad * (log2(bad / (bad + good)) - log2(bad0 / (bad0 + good0)))


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_tests: int = 3, bins: int = 64,
                min_precision: float = 0.95, min_share: float = 0.002) -> list[Rule]:
    """Learn rules for bad rows from text statistics with a column ``bad`` (boolean) and ``doc_id``.

    A rule stays only if at least ``min_precision`` of the pruning rows it
    covers are bad and it covers ``min_share`` of all bad ones. Rows with null
    ``bad`` are ignored; without good or bad rows there are no rules.
    """
    names = list(features())
    rows = labelled.where(F.col("bad").isNotNull()).withColumn("_prune", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)
    cuts = rows.select(*[c.alias(n) for n, c in features().items()]).approxQuantile(
        names, [k / bins for k in range(1, bins)], 0.2 / bins)
    cuts = {name: sorted({round(c, 6) for c in values}) for name, values in zip(names, cuts)}
    if not any(cuts.values()):
        return []

    def bin_of(name: str) -> Column:
        """How many cuts lie below the value."""
        edges = F.array(*[F.lit(float(c)) for c in cuts[name]])
        return F.size(F.filter(edges, lambda c: c < features()[name]))

    def covered_counts(rule: Rule, taken: list[Rule]) -> DataFrame:
        return rows.where(_all(rule) & rejected_by(taken).isNull())

    def grow(taken: list[Rule]) -> Rule:
        rule: Rule = ()
        for _ in range(max_tests):
            part = covered_counts(rule, taken).where(~F.col("_prune"))
            counts = (part.select("bad", F.explode(F.array(*[
                F.struct(F.lit(n).alias("name"), bin_of(n).alias("bin")) for n in names])).alias("x"))
                .groupBy("x.name", "x.bin").agg(F.sum(F.col("bad").cast("long")).alias("bad"),
                                                F.sum((~F.col("bad")).cast("long")).alias("good")).collect())
            bad0 = sum(r["bad"] for r in counts) / len(names)
            good0 = sum(r["good"] for r in counts) / len(names)
            if not bad0 or not good0:
                break
            options = []
            for name in names:
                for k, cut in enumerate(cuts[name]):
                    for above in (False, True):
                        side = [r for r in counts if r["name"] == name and (r["bin"] > k) == above]
                        bad, good = sum(r["bad"] for r in side), sum(r["good"] for r in side)
                        options.append((_gain(bad, good, bad0, good0), name, above, cut))
            best = max(options)
            if best[0] <= 1e-9:
                break
            rule += (Threshold(*best[1:]),)
        return rule

    def prune(rule: Rule, taken: list[Rule]) -> tuple[Rule, int, int]:
        """The prefix of the rule that does best on the pruning rows, with the bad and good rows it covers."""
        part = covered_counts((), taken).where("_prune")
        sums = [F.sum((_all(rule[:k]) & (F.col("bad") == wanted)).cast("long"))
                for k in range(1, len(rule) + 1) for wanted in (True, False)]
        found = [v or 0 for v in part.agg(*[s.alias(f"c{i}") for i, s in enumerate(sums)]).first()]
        pairs = [(found[2 * k], found[2 * k + 1]) for k in range(len(rule))]
        k = max(range(len(rule)), key=lambda i: ((pairs[i][0] - pairs[i][1]) / max(1, sum(pairs[i])), pairs[i][0], -i))
        return rule[:k + 1], *pairs[k]

    total_bad = rows.where("bad").count()
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = grow(rules)
        if not rule:
            break
        rule, bad, good = prune(rule, rules)
        if bad < max(1, min_share * total_bad / 3) or bad < min_precision * (bad + good):
            break
        rules.append(rule)
    return rules


def rules_from(stats: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules from the statistics of documents that ``labels`` (doc_id, quality 0 bad or 1 good) marks.

    Documents that the fixed rules reject teach nothing. A document with both marks is bad.
    """
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    return learn_rules(saved(stats.join(marks, "doc_id").where(~base_failed()), "labelled-statistics"))


def with_verdict(stats: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed, rule (number of the learned rule that rejects the row, else null) and kept."""
    return (stats.withColumn("base_failed", base_failed())
            .withColumn("rule", F.when(~F.col("base_failed"), rejected_by(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the five statistics, base_failed, rule and kept for every row of ``docs`` (doc_id, text)."""
    stats = saved(text_statistics(docs.select("doc_id", "text")).drop("text"), "text-statistics")
    return with_verdict(stats, rules_from(stats, labels))


def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that fixed and learned rules keep, with all their columns as they are."""
    row = F.xxhash64("doc_id", "text")
    stats = saved(text_statistics(docs.select("doc_id", "text", row.alias("_key"))).drop("text"), "text-statistics")
    kept = with_verdict(stats, rules_from(stats, labels)).where("kept").select("_key")
    return docs.join(kept, F.xxhash64(docs["doc_id"], docs["text"]) == kept["_key"], "left_semi")
