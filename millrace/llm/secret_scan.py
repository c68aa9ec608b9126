"""Detect credentials in documents with regex rules, plus a CNN for the remaining candidates."""

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, concat, floor, inline_outer, length, lit, substr

from millrace.llm.batches import map_text_batches
from millrace.llm.columns import (
    unnest_row,
    nest_row,
    repartition_small_input,
    deterministic_uniform,
)
from millrace.llm.secret_network import SecretModel, fit_secret_model
from millrace.llm.secret_patterns import Finding, Span, candidates, rule_spans
from millrace.llm.secret_variants import generate_synthetic_findings
from millrace.workspace import materialize

MODEL_KIND = "model"

_CANDIDATE_BATCH_SIZE = 4096
_SNIPPETS, _SNIPPET_CHARS = 2000, 80
_THRESHOLD_STEPS = 10_000

# Longer candidates are scanned in full, but excluded from the training sample to bound its size.
_MAX_TRAINING_CHARS = 256

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
        }
    )
)
_FINDINGS_TYPE = pa.list_(
    pa.struct({**dict.fromkeys(Finding._fields, pa.string()), "is_secret": pa.bool_()})
)
_NUMBER = re.compile(r"[0-9+/.-]+")
_MAIL_HOST = re.compile(r"@[a-z0-9.-]+\.[a-z]+", re.IGNORECASE)
_URL_USER = re.compile(r"://[^\s:/@]*:\Z")
_URL_USER_CHARS = 128


def train_secret_model(
    docs: DataFrame,
    findings: DataFrame | None = None,
    *,
    min_recall: float = 0.99,
    sample_documents: int = 20_000,
    max_findings: int = 4000,
    augmented: int = 6000,
    seed: int = 0,
) -> SecretModel:
    """Train on a bounded sample of labelled findings, then tune the threshold on the full set.

    Args:
        findings: Manually labelled findings with columns ``before``, ``candidate``, ``after`` and
            ``is_secret``. Defaults to running ``label_by_rules`` on all documents.
        min_recall: Minimum recall the threshold must achieve, both on the holdout set and on all
            distinct labelled secrets.
        sample_documents: Approximate number of documents sampled as context for synthetic examples.
        max_findings: Maximum number of distinct labelled findings for training and calibration.
        augmented: Number of synthetic examples to add. These alone suffice if the input is empty.
    """
    labelled_df = (
        (
            label_by_rules(repartition_small_input(docs))
            if findings is None
            else findings
        )
        .select(*Finding._fields, "is_secret")
        .fillna("", ["before", "after"])
        .dropna()
        .distinct()
    )
    labelled_df = materialize(labelled_df, "findings")
    train_df = labelled_df.filter(
        length(concat(*Finding._fields)) <= _MAX_TRAINING_CHARS
    )
    # Downsample first, or every task would send ``max_findings`` rows to the final top-k merge.
    train_df = train_df.filter(
        deterministic_uniform(*train_df.columns) * train_df.count()
        < 1.1 * max_findings + 100
    )
    is_sampled = (
        deterministic_uniform("doc_id", "text", seed=seed) * docs.count()
        < sample_documents
    )
    snippet = substr("text", (length("text") / 2).cast("int"), lit(_SNIPPET_CHARS))
    snippets_df = (
        docs.filter(is_sampled).select(snippet.alias("snippet")).dropna().distinct()
    )
    examples = [
        (Finding(*row[:3]), row.is_secret)
        for row in _sample_by_hash(train_df, max_findings)
    ]
    examples += generate_synthetic_findings(
        [row.snippet for row in _sample_by_hash(snippets_df, _SNIPPETS)],
        augmented,
        seed,
    )
    model = fit_secret_model(
        [e[0] for e in examples], [e[1] for e in examples], min_recall, seed
    )
    global_threshold = recall_threshold(
        labelled_df.filter("is_secret"), model, min_recall
    )
    return model._replace(threshold=min(model.threshold, global_threshold))


def recall_threshold(
    secrets: DataFrame, model: SecretModel, min_recall: float
) -> float:
    """Return the highest threshold, to four decimals, that achieves ``min_recall`` on ``secrets``.

    Scoring runs on the executors and only a histogram is collected. Returns 1 for empty input.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        findings = (Finding(**row) for batch in batches for row in batch.to_pylist())
        while finding_batch := list(islice(findings, _CANDIDATE_BATCH_SIZE)):
            yield pa.record_batch({"probability": model.probabilities(finding_batch)})

    scored_df = secrets.select(*Finding._fields).mapInArrow(
        score_batches, "probability double"
    )
    histogram = (
        scored_df.groupBy(floor(col("probability") * _THRESHOLD_STEPS))
        .count()
        .collect()
    )
    remaining = min_recall * sum(n for _, n in histogram)
    for bucket, n in sorted(histogram, reverse=True):
        remaining -= n
        if remaining <= 0:
            return bucket / _THRESHOLD_STEPS
    return 1.0


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Return the findings that heuristics can label unambiguously.

    Rule matches and passwords in URLs are secrets. Numbers and email addresses are benign.
    """

    def label_batch(texts: pa.Array) -> list[pa.Array]:
        findings_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        for i, match, is_known in candidates(
            texts, rule_spans(texts, values_only=True)
        ):
            at_sign_positions = (match.start() - 1, match.end())
            is_email = any(
                _MAIL_HOST.match(match.string, pos) for pos in at_sign_positions
            )
            is_secret = is_known or _is_url_password(match)
            if is_secret or is_email or _NUMBER.fullmatch(match[0]):
                findings_by_text[i].append((*Finding.of(match), is_secret))
        return [pa.array(findings_by_text, _FINDINGS_TYPE)]

    schema = "array<struct<before string, candidate string, after string, is_secret boolean>>"
    labelled_df = docs.select(
        map_text_batches("text", label_batch, {"findings": schema}).alias("found")
    )
    return labelled_df.select(inline_outer("found.findings")).filter(
        col("candidate").isNotNull()
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Scan the full text of each document for secrets, without a shuffle.

    Returns:
        The input columns plus ``secrets``, which replaces any input column of that name. It is an
        array of structs with ``kind``, ``start``, ``end`` (code points, exclusive) and
        ``probability``, sorted by start, then rule. Rule matches are included in full with
        probability 1, and assignment spans start at the keyword. Model detections not covered by
        a rule match have kind ``model``. Null and empty texts yield an empty array, duplicate rows
        yield duplicate results, and empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        spans_by_text = rule_spans(texts)
        for i, span in list(_model_spans(texts, spans_by_text, model)):
            spans_by_text[i].append(span)
        return [
            pa.array(
                [sorted(spans, key=lambda span: span.start) for spans in spans_by_text],
                _SPANS_TYPE,
            )
        ]

    schema = "array<struct<kind string, start long, end long, probability double>>"
    secrets = map_text_batches("text", scan_batch, {"secrets": schema})["secrets"]
    return unnest_row(
        nest_row(repartition_small_input(docs), secrets=secrets), "secrets"
    )


def _is_url_password(match: re.Match) -> bool:
    text, (start, end) = match.string, match.span()
    search_start = max(start - _URL_USER_CHARS, 0)
    return text.startswith("@", end) and bool(
        _URL_USER.search(text, search_start, start)
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect a deterministic, hash-based sample of up to ``max_rows`` rows."""
    return df.orderBy(deterministic_uniform(*df.columns)).limit(max_rows).collect()


def _model_spans(
    texts: pa.Array, known_spans: list[list[Span]], model: SecretModel
) -> Iterator[tuple[int, Span]]:
    unclassified = (
        (i, match)
        for i, match, is_known in candidates(texts, known_spans)
        if not is_known
    )
    while batch := list(islice(unclassified, _CANDIDATE_BATCH_SIZE)):
        probabilities = model.probabilities([Finding.of(match) for _, match in batch])
        for (i, match), probability in zip(batch, probabilities.tolist()):
            if probability >= model.threshold:
                yield i, Span(MODEL_KIND, *match.span(), probability)
