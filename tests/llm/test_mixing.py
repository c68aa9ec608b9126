"""Tests for raking to target shares and sampling with the fitted probabilities."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from millrace import SettingsError
from millrace.llm import plans
from millrace.llm.mixing import (
    LISTED_VALUES,
    TemperatureWeights,
    keyword_topic,
    mix_documents,
)
from millrace.llm.raking import rake
from tests.support import assert_same_rows, collect_tuples

UNIFORM_WEIGHTS = {"source": {"web": 1, "books": 1}, "lang": {"en": 1, "de": 1}}


def token_totals(df, group_col: str, weight_expr: str) -> dict:
    return dict(
        collect_tuples(
            df.groupBy(group_col).agg(expr(f"sum(n_tokens * double({weight_expr}))"))
        )
    )


@pytest.fixture
def correlated(spark):
    """Build a skewed corpus where one source has most of the rows and most of one language."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id % 7)) AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(id % 10 < 6 AND id % 11 > 1 OR id % 13 < 4, 'en', 'de') AS lang",
        "int(id % 3) AS topic",
    )


def test_meets_all_target_marginals_regardless_of_partitioning(correlated):
    targets = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.7, "de": 0.3},
        "topic": {0: 0.5, 1: 0.25, 2: 0.25},
    }
    mixed_df = mix_documents(correlated, targets, 0.3)
    token_budget = 0.3 * mixed_df.agg(F.sum("n_tokens")).first()[0]
    for column, shares in targets.items():
        expected = {value: share * token_budget for value, share in shares.items()}
        assert token_totals(mixed_df, column, "probability") == pytest.approx(expected)
        assert token_totals(mixed_df, column, "sampled") == pytest.approx(
            expected, rel=0.05
        )
    assert mixed_df.agg(F.max("probability")).first()[0] == 1
    repartitioned_df = mix_documents(correlated.repartition(3), targets, 0.3)
    assert_same_rows(
        repartitioned_df.filter("doc_id < 500"), mixed_df.filter("doc_id < 500")
    )


def test_fully_samples_scarce_value_and_excludes_unlisted_value(correlated, caplog):
    mixed_df = mix_documents(
        correlated, {"source": {"web": 1, "books": 9}}, 0.5, tokens=lit(1)
    )
    totals = token_totals(mixed_df, "source", "probability")
    assert totals == pytest.approx({"web": 6000, "books": 9000, None: 0})
    assert "A share of source misses its target" in caplog.text


def test_temperature_weights_balance_largest_values_and_pool_the_rest(correlated):
    mixed_df = mix_documents(
        correlated, {"source": TemperatureWeights(0, largest=1)}, 0.2, tokens=lit(1)
    )
    totals = token_totals(mixed_df, "source", "probability")
    assert totals == pytest.approx({"web": 3000, "books": 2250, None: 750})


@pytest.mark.usefixtures("as_if_large")
def test_meets_per_source_targets_at_high_cardinality(correlated):
    source_expr = f"if(doc_id % 3 = 0, NULL, pmod(hash(doc_id), {3 * LISTED_VALUES}))"
    docs = correlated.withColumn("source", expr(source_expr))
    mixed_df = mix_documents(docs, {"source": TemperatureWeights(0.5)}, 0.1)
    input_totals = token_totals(mixed_df, "source", "1")
    scale = (
        0.1 * sum(input_totals.values()) / sum(n**0.5 for n in input_totals.values())
    )
    expected = {source: scale * n**0.5 for source, n in input_totals.items()}
    assert token_totals(mixed_df, "source", "probability") == pytest.approx(expected)
    assert mixed_df.count() == docs.count()


def test_distributed_raking_matches_driver_side_raking(correlated, caplog):
    docs = correlated.withColumn("source", expr("if(doc_id % 50 = 0, 'news', source)"))
    targets = {
        "source": {"web": 2, "books": 2, "news": 1},
        "lang": TemperatureWeights(0.9),
    }

    def fit_probabilities(**options) -> dict:
        caplog.clear()
        mixed_df = mix_documents(docs, targets, 0.3, **options)
        assert "A share of source misses its target" in caplog.text
        cells = collect_tuples(
            mixed_df.select("source", "lang", "probability").distinct()
        )
        return {(source, lang): probability for source, lang, probability in cells}

    assert fit_probabilities(listed_cells=0) == pytest.approx(
        fit_probabilities(), abs=1e-5
    )


def test_logs_conflicting_targets(caplog):
    cells = [("web", "en", 100), ("books", "de", 100)]
    factors = rake(cells, UNIFORM_WEIGHTS | {"lang": {"en": 9, "de": 1}}, 0.2)
    assert "misses its target" in caplog.text
    weighted_total = sum(
        n * factors["source"][source] * factors["lang"][lang]
        for source, lang, n in cells
    )
    assert weighted_total == pytest.approx(40)


@pytest.mark.parametrize(
    ("targets", "share"), [({}, 1), (UNIFORM_WEIGHTS, 0), ({"lang": {"en": -1}}, 1)]
)
def test_rejects_invalid_settings(correlated, targets, share):
    with pytest.raises(SettingsError):
        mix_documents(correlated.limit(1), targets, share)


def test_assigns_topic_with_most_keyword_matches(numbered):
    docs = numbered(
        "The COURT, the law.", "law: code, server", "code law", "lawn", None
    )
    topic = keyword_topic(
        "text", {"law": "court law", "computing": "code server"}, "other"
    )
    topics = dict(collect_tuples(docs.select("doc_id", topic.alias("topic")))).values()
    assert list(topics) == ["law", "computing", "law", "other", "other"]


def test_report_samples_half_of_tokens_and_rebalances_languages(spark, sample_dir):
    mixed_df = plans.source_mixture(spark, sample_dir)
    input_totals = token_totals(mixed_df, "lang", "1")
    scale = sum(input_totals.values()) / 2 / sum(n**0.7 for n in input_totals.values())
    expected = {lang: scale * n**0.7 for lang, n in input_totals.items()}
    assert token_totals(mixed_df, "lang", "probability") == pytest.approx(
        expected, rel=1e-3
    )
