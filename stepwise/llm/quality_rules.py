"""Quality filter: a decision list learned from labelled documents.

Text statistics are column expressions. Thresholds on them are learned by
sequential covering: a rule grows one condition at a time on one part of the
labelled documents, is pruned on the other, and is kept if it is precise there;
the documents it covers are set aside and the next rule is grown. The result is
an ordered list of readable conditions, applied as one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r" \t-\r"

#: Labelled documents that rules are learned from, at most.
MAX_LABELLED = 20_000

#: Statistics that rules may use, as parts of the columns of ``text_statistics``.
FEATURES = {
    "n_words": "cast(s.n_words as double)",
    "mean_word_chars": "s.word_chars / greatest(s.n_words, 1)",
    "symbols_per_word": "s.n_symbols / greatest(s.n_words, 1)",
    "dup_line_share": "s.n_dup_lines / greatest(s.n_lines, 1)",
    "repeat_word_share": "s.n_repeat_words / greatest(s.n_words, 1)",
    "distinct_word_share": "s.n_distinct_words / greatest(s.n_words, 1)",
    "upper_share": "s.n_upper / greatest(s.word_chars, 1)",
    "exclamations_per_word": "s.n_exclamations / greatest(s.n_words, 1)",
}


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _chars(text: Column, signs: str) -> Column:
    """How many characters of the regular-expression class ``signs`` there are."""
    return F.length(F.regexp_replace(text, f"[^{signs}]++", ""))


def _repeat_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice."""
    def starts_covered(starts: Column) -> Column:
        """Each window covers five words, less those of the next window."""
        return F.aggregate(F.transform(starts, lambda s, i: F.least(F.lit(5), F.coalesce(F.get(starts, i + 1) - s, F.lit(5)))),
                           F.lit(0), lambda total, own: total + own)

    def repeated(windows: Column) -> Column:
        def starts(ordered: Column) -> Column:
            same = lambda x, other: F.coalesce(other["h"] == x["h"], F.lit(False))
            return F.transform(F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1))),
                               lambda x: x["i"])

        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        covered = _bind(F.sort_array(_bind(placed, starts)), starts_covered)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)

    def windows(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - 5)
        return F.transform(places, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(5)]))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) < 5, 0).otherwise(_bind(_bind(hashed, windows), repeated))


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; null counts as empty.

    ``word_chars`` are characters in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, ``n_repeat_words`` the words in five-word windows that occur twice.
    """
    def counts(text: Column) -> Column:
        words = F.filter(F.split(text, f"[{SPACE}]+"), lambda word: word != "")
        lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
        by_words = _bind(words, lambda w: F.struct(
            F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct_words"),
            _repeat_words(w).alias("n_repeat_words")))
        by_lines = _bind(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
        return F.struct(by_words.alias("w"), by_lines.alias("l"),
                        F.length(F.regexp_replace(text, f"[{SPACE}]++", "")).alias("word_chars"),
                        _chars(text, "#*$%&|<>").alias("n_symbols"), _chars(text, "A-Z").alias("n_upper"),
                        _chars(text, "!").alias("n_exclamations"))

    names = {"w": ("n_words", "n_distinct_words", "n_repeat_words"), "l": ("n_lines", "n_dup_lines")}
    return _bind(_bind(F.coalesce(text, F.lit("")), counts), lambda c: F.struct(
        *[c[part][name].cast("long").alias(name) for part, own in names.items() for name in own],
        *[c[name].cast("long").alias(name) for name in ("word_chars", "n_symbols", "n_upper", "n_exclamations")]))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool         # feature > threshold, or else <=
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.feature] > self.threshold) == self.above


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule])


def _precision(hit: np.ndarray, bad: np.ndarray) -> float:
    """Share of bad documents among those hit, less for few of them."""
    return (hit & bad).sum() / (hit.sum() + 2)


def _grown(values: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> Rule:
    """Conditions added while they raise FOIL's information gain."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < max_conditions and (inside & ~bad).any():
        p, best = (inside & bad).sum(), (0.0, None, None)
        before = np.log2(p / inside.sum())
        for name, value in values.items():
            for threshold in np.unique(np.quantile(value[inside], np.linspace(0, 1, 65), method="lower")).tolist():
                for above in (True, False):
                    hit = inside & ((value > threshold) == above)
                    if own := (hit & bad).sum():
                        gain = own * (np.log2(own / hit.sum()) - before)
                        if gain > best[0] + 1e-9:
                            best = (gain, Condition(name, above, threshold), hit)
        if best[1] is None:
            break
        rule, inside = (*rule, best[1]), best[2]
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9,
                max_rules: int = 12, max_conditions: int = 4) -> list[Rule]:
    """Rules that describe the ``bad`` rows of ``values``, most useful first.

    Two of three rows grow rules, the third prunes and accepts them. Without
    bad rows, or if no rule is precise enough, the list is empty.
    """
    rules: list[Rule] = []
    prune = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while len(rules) < max_rules and (left & ~prune & bad).sum() >= 3:
        grow, test = left & ~prune, left & prune
        rule = _grown({k: v[grow] for k, v in values.items()}, bad[grow], max_conditions)
        if not rule:
            break
        tested = {k: v[test] for k, v in values.items()}
        rule = max((rule[:i] for i in range(1, len(rule) + 1)),
                   key=lambda r: (_precision(_covered(r, tested), bad[test]), -len(r)))
        hit = _covered(rule, tested)
        if (hit & bad[test]).sum() < max(2, min_precision * hit.sum()):
            break
        rules.append(rule)
        left &= ~_covered(rule, values)
    return rules


def labelled_statistics(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Features of at most ``limit`` labelled documents, chosen by a hash of
    their id, and which of them are bad (``quality`` 0; one 0 is enough)."""
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", text_statistics(F.col("text")).alias("s"))
            .select(F.xxhash64("doc_id").alias("h"), "quality", *[F.expr(e).alias(n) for n, e in FEATURES.items()])
            .collect())
    rows.sort()
    return ({name: np.array([r[name] for r in rows], float) for name in FEATURES},
            np.array([r.quality == 0 for r in rows], bool))


def fired_rule(rules: list[Rule], statistics: str = "s") -> Column:
    """Number (from 1) of the first rule that holds, as one conditional
    expression over a ``text_statistics`` column; null if none does."""
    fired = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        tests = [F.expr(FEATURES[c.feature].replace("s.", f"{statistics}.")) > c.threshold if c.above else
                 F.expr(FEATURES[c.feature].replace("s.", f"{statistics}.")) <= c.threshold for c in rule]
        hit = tests[0]
        for test in tests[1:]:
            hit = hit & test
        fired = F.when(hit, F.lit(number)).otherwise(fired)
    return fired


def base_failed(statistics: str = "s") -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    n, repeat = F.col(f"{statistics}.n_words"), F.col(f"{statistics}.n_repeat_words")
    return (n < 10) | (100 * repeat > 20 * n)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics and verdict for every row: ``doc_id``, the counts of
    ``text_statistics``, ``base_failed``, ``rule`` (the learned rule that
    rejects it, or null) and ``kept``.

    A null text counts as empty and fails; repeated rows are judged alike; a
    null ``doc_id`` stays null; other columns are ignored.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_statistics(F.col("text")).alias("s"))
            .select("doc_id", "s", base_failed().alias("base_failed"), fired_rule(rules).alias("rule"))
            .select("doc_id", "s.*", "base_failed", "rule", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept")))


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    row = docs.select(F.struct("*").alias("row"), text_statistics(F.col("text")).alias("s"))
    return row.where(~base_failed() & fired_rule(rules).isNull()).select("row.*")
