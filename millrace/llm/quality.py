"""Quality filtering by weak supervision, in SQL functions alone.

Rules vote for or against a document, or abstain. All rules start out alike and no labels are
needed: expectation-maximisation estimates from their agreement how often each is right (Dawid and
Skene, 1979), and a document is judged by its posterior probability of being good. One objection
from a rule that often errs therefore does not cost a document its place.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exp,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from millrace.errors import SettingsError
from millrace.llm.columns import (
    unnest_row,
    nest_row,
    repartition_small_input,
    or_empty,
    words,
)
from millrace.llm.stop_words import STOP_WORDS
from millrace.workspace import materialize

REPEAT_WINDOW = 5

# The model is fitted to the distinct patterns of votes, of which there are at most 3 ** rules.
MAX_RULES = 12

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_sentence_lines",
    "n_stop_words",
    "n_punctuation",
    "n_capital_runs",
)

# Every estimate starts from a few imagined votes, which steady small inputs and name the two
# classes: good documents are the majority and pass nearly all rules, bad ones fail some.
_PRIOR_VOTES = 10
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.97
_PRIOR_ON_BAD = 0.4
_MAX_STEPS, _TOLERANCE = 200, 1e-7


class Rule(NamedTuple):
    """Two SQL conditions on the ``MEASURES``. Where neither holds, the rule abstains."""

    bad: str
    good: str

    def vote(self) -> Column:
        """-1 against the document, 1 for it, or 0."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


RULES = {
    "length": Rule("n_words < 10", "n_words >= 50"),
    "word_length": Rule(
        "word_chars < 2 * n_words OR word_chars > 15 * n_words",
        "word_chars > 3 * n_words AND word_chars < 10 * n_words",
    ),
    "symbols": Rule("n_symbols > 0.2 * n_words", "n_symbols < 0.03 * n_words"),
    "punctuation": Rule(
        "n_punctuation > 0.45 * n_words", "n_punctuation < 0.3 * n_words"
    ),
    "capitals": Rule(
        "n_capital_runs > 0.3 * n_words", "n_capital_runs < 0.1 * n_words"
    ),
    "stop_words": Rule(
        "n_words >= 20 AND n_stop_words < 0.07 * n_words",
        "n_stop_words > 0.14 * n_words",
    ),
    "repeated_words": Rule(
        "n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"
    ),
    "repeated_lines": Rule(
        "n_dup_lines > 0.3 * n_lines", "n_lines >= 3 AND n_dup_lines = 0"
    ),
    "line_endings": Rule(
        "n_sentence_lines < 0.3 * n_lines", "n_sentence_lines > 0.9 * n_lines"
    ),
}


class LabelModel(NamedTuple):
    """The share of good documents, and how often each rule's vote is right on good and bad ones.

    Rules are taken to err independently, and an abstention to say nothing.
    """

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def evidence(self) -> list[tuple[float, float, float]]:
        """What each rule adds to the log odds by voting -1, 0 and 1.

        A rule that does worse than chance is ignored, so a vote never counts for its opposite.
        """
        return [
            (
                min(math.log((1 - good) / bad), 0.0),
                0.0,
                max(math.log(good / (1 - bad)), 0.0),
            )
            for good, bad in zip(self.right_on_good, self.right_on_bad)
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """The posterior probability that a document with this array of votes is good."""
        terms = (
            lit(list(added))[votes[i] + 1] for i, added in enumerate(self.evidence())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds()))))


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    *,
    min_probability: float = 0.5,
    min_words: int = 10,
    max_repeat_pct: int = 20,
    stop_words: Collection[str] = STOP_WORDS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Judge every document by a label model that is fitted to the votes on all of them.

    The texts are read once and never shuffled. Null and empty texts have no words and fail;
    repeated rows each count in the fit and get the same verdict; an empty table stays empty.

    Args:
        keep: The input columns to return, by default all. They are written to the shared folder
            with the measures, so leave out the text if it is not needed.

    Returns:
        Those columns, and in place of any of the same name: the ``MEASURES``; ``votes``, in the
        order of the rules; ``quality``, the posterior probability; ``base_failed``, for fewer than
        ``min_words`` words or over ``max_repeat_pct`` per cent of them in repeated windows; and
        ``kept``, for the other documents whose quality is at least ``min_probability``.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise SettingsError(f"Give between 1 and {MAX_RULES} rules, not {len(rules)}")
    measured = _compute_metrics(
        nest_row(repartition_small_input(docs), keep, text=or_empty("text")), stop_words
    )
    votes = array(*(rule.vote() for rule in rules.values()))
    voted = materialize(measured, "quality").withColumn("votes", votes)
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_pct * n_words
    )
    judged = (
        voted.withColumn(
            "quality", fit_label_model(voted, len(rules)).probability(col("votes"))
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (col("quality") >= min_probability))
    )
    return unnest_row(
        judged, *QUALITY_METRICS, "votes", "quality", "base_failed", "kept"
    )


def fit_label_model(voted: DataFrame, rules: int) -> LabelModel:
    """Fit a model to a column ``votes``. One aggregation gives all that the iterations need."""
    patterns = sorted(voted.groupBy("votes").count().collect())
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * rules, (_PRIOR_ON_BAD,) * rules
    )
    for _ in range(_MAX_STEPS):
        last, model = model, _run_em_step(model, patterns)
        before, after = (
            (m.good_share, *m.right_on_good, *m.right_on_bad) for m in (last, model)
        )
        if math.dist(before, after) < _TOLERANCE:
            break
    return model


def _run_em_step(
    model: LabelModel, patterns: Sequence[tuple[list[int], int]]
) -> LabelModel:
    """Share each pattern's documents out by their posterior, then recount the rules' hits."""
    evidence = model.evidence()
    prior = model.prior_log_odds()
    on_good, on_bad = (
        [dict.fromkeys((-1, 0, 1), 0.0) for _ in evidence] for _ in range(2)
    )
    all_good = all_bad = 0.0
    for votes, documents in patterns:
        log_odds = prior + sum(added[vote + 1] for added, vote in zip(evidence, votes))
        good = documents / (1 + math.exp(-log_odds))
        all_good = all_good + good
        all_bad = all_bad + documents - good
        for rule, vote in enumerate(votes):
            on_good[rule][vote] += good
            on_bad[rule][vote] += documents - good
    return LabelModel(
        _smoothed_accuracy(all_good, all_bad, _PRIOR_GOOD_SHARE),
        tuple(
            _smoothed_accuracy(votes[1], votes[-1], _PRIOR_ON_GOOD) for votes in on_good
        ),
        tuple(
            _smoothed_accuracy(votes[-1], votes[1], _PRIOR_ON_BAD) for votes in on_bad
        ),
    )


def _smoothed_accuracy(hits: float, misses: float, prior: float) -> float:
    return (hits + _PRIOR_VOTES * prior) / (hits + misses + _PRIOR_VOTES)


def _compute_metrics(rows: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """``row`` and the ``MEASURES`` of ``text``."""
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    rows = _with_repeats(rows.withColumns({"words": words("text"), "lines": lines}))
    newly_covered = transform(
        "repeats",
        lambda start, i: least(start - get("repeats", i - 1), lit(REPEAT_WINDOW)),
    )
    measures = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": aggregate(newly_covered, lit(0), lambda total, n: total + n),
        "n_lines": size("lines"),
        "n_sentence_lines": regexp_count(
            "text", lit(r"""[.!?]["')]?[^\S\n]*+(?:\n|\z)""")
        ),
        "n_stop_words": size(
            F.filter("words", lambda word: word.isin(sorted(stop_words)))
        ),
        "n_punctuation": regexp_count("text", lit(r"\p{Punct}")),
        "n_capital_runs": regexp_count("text", lit(r"\p{Lu}{2,}")),
    }
    return rows.select(
        "row", *(measures[name].cast("bigint").alias(name) for name in QUALITY_METRICS)
    )


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``repeats``: the ascending starts of the windows of ``words`` that occur more than once.

    Hashes rule out most windows, and most documents without any sorting. The remaining windows are
    compared word for word. Each array is a column of its own, so that it is computed only once.
    """

    def window(start: Column) -> list[Column]:
        return [col("words")[start + i] for i in range(REPEAT_WINDOW)]

    firsts = F.slice("words", 1, greatest(size("words") - (REPEAT_WINDOW - 1), lit(0)))
    hashes = transform(firsts, lambda _, start: F.hash(*window(start)))
    some_equal = size(array_distinct("hashes")) < size("hashes")
    suspects = F.slice("hashes", 1, when(some_equal, size("hashes")).otherwise(0))
    by_words = transform(
        _duplicate_key_starts("by_hash"),
        lambda start: _key_start_struct(concat_ws(" ", *window(start)), start),
    )
    return (
        rows.withColumn("hashes", hashes)
        .withColumn("by_hash", sort_array(transform(suspects, _key_start_struct)))
        .withColumn("by_words", sort_array(by_words))
        .withColumn("repeats", sort_array(_duplicate_key_starts("by_words")))
    )


def _key_start_struct(key: Column, start: Column) -> Column:
    return struct(key.alias("key"), start.alias("start"))


def _duplicate_key_starts(ordered: str) -> Column:
    def has_twin(entry: Column, i: Column) -> Column:
        previous = get(ordered, i - 1)
        following = get(ordered, i + 1)
        return (entry["key"] == previous["key"]) | (entry["key"] == following["key"])

    return F.filter(ordered, has_twin)["start"]
