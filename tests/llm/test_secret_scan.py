"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from millrace import SettingsError
from millrace.llm import plans
from millrace.llm.secret_network import Network, encode, fit_secret_model
from millrace.llm.secret_patterns import Finding, rule_spans
from millrace.llm.secret_scan import label_by_rules, scan_secrets, train_secret_model
from millrace.llm.secret_variants import generate_synthetic_findings
from tests.llm.texts import prose
from tests.support import collect_dicts, collect_tuples

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model():
    return fit_secret_model(
        *zip(*generate_synthetic_findings([prose(1)], 6000, seed=1)),
        min_recall=0.98,
        seed=1,
    )


def test_rule_spans_match_reference_regexes():
    parts = "TOKEN toKen ſecret api_key passwd = : ' AKIA 0123ABCDEFGH 😀 short".split()
    parts += [" ", "\n", "0123456789abcdef"] * 3
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(500)]
    texts += ["", "token=secret: abcdefghi"]
    actual = [[span[:3] for span in spans] for spans in rule_spans(pa.array(texts))]
    assert actual == [reference_spans(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_assignment_span_includes_keyword_but_min_length_applies_to_value():
    texts = pa.array(
        ['😀 "API_KEY" : "abcd1234"', "password = abcd123", "token=" + "a" * 32]
    )
    actual = [[span[:3] for span in spans] for spans in rule_spans(texts)]
    assert actual == [[("assign", 3, 23)], [], [("assign", 0, 38), ("hex", 6, 38)]]


def test_assignment_keyword_is_not_labelled_as_secret(numbered):
    labelled_df = label_by_rules(numbered("passWord: abc12345xyz"))
    assert collect_tuples(labelled_df, "candidate", "is_secret") == [
        ("abc12345xyz", True)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(param.astype(float) for param in Network.initial(rng)))
    windows = rng.integers(256, size=(4, 64))
    labels = np.array([0, 1, 1, 0])

    def compute_loss(net: Network) -> float:
        return np.logaddexp(0, net.logits(windows) * (1 - 2 * labels)).mean()

    for name, param, gradient in zip(
        Network._fields, network, network.gradients(windows, labels)
    ):
        step = rng.normal(0, 1e-7, param.shape)
        loss_delta = compute_loss(
            network._replace(**{name: param + step})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_model_meets_recall_and_is_calibrated_on_unseen_findings(model):
    findings, labels = zip(*generate_synthetic_findings([prose(2)], 4000, seed=2))
    probabilities = model.probabilities(findings)
    labels = np.array(labels)
    flagged = probabilities >= model.threshold
    assert flagged[labels].mean() > 0.96 and flagged[~labels].mean() < 0.01
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.01)


def test_encodes_long_candidate_without_truncation():
    windows, finding_indices = encode([Finding("", "a" * 999 + "Z", "")])
    assert (
        set(finding_indices) == {0}
        and (windows >= 128).sum() >= 1000
        and ord("Z") + 128 in windows[-1]
    )


def test_model_detects_secrets_missed_by_rules_without_false_positives(numbered, model):
    model_secret = "ghp_x7Kq2Lm9Rt4Vb8Nc1Zw5Hs3Jd6Fg0PyAeUiO"
    rule_secret = "hunter2hunter2"
    benign_text = "write to ann.42@mail3.example.com on 2025-03-04 from 10.20.30.40 about getUserName"
    scanned_df = scan_secrets(
        numbered(f"😀 use {model_secret} or password={rule_secret}", benign_text, None),
        model,
    )
    actual = [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["secrets"]
        ]
        for row in collect_dicts(scanned_df)
    ]
    assert actual == [
        [("model", model_secret), ("assign", f"password={rule_secret}")],
        [],
        [],
    ]


def test_rules_label_only_unambiguous_findings(numbered):
    labelled_df = label_by_rules(
        numbered("token: abc12345xyz and 555-0100 and mystery123 today")
    )
    labels = collect_tuples(labelled_df, "candidate", "is_secret")
    assert labels == [("555-0100", False), ("abc12345xyz", True)]


def test_url_password_is_not_labelled_as_email_address(numbered):
    labelled_df = label_by_rules(
        numbered("ftp://ann:k3Pq9xLm2z@example.org or ann.1984@example.org")
    )
    assert collect_tuples(labelled_df, "candidate", "is_secret") == [
        ("ann.1984", False),
        ("k3Pq9xLm2z", True),
    ]


def test_model_detects_url_passwords_and_alphabetic_keys(numbered, model):
    url_password = "k3Pq9xLm2zR7"
    alphabetic_key = "qzjxkvbwpfgmyqzkxjvw"
    texts = (
        f"open mysql://shop:{url_password}@example.org now",
        f"set auth={alphabetic_key} there",
    )
    scanned_df = scan_secrets(
        numbered(*texts, "the topic: internationalisation of the team"), model
    )
    actual = [
        [row["text"][span["start"] : span["end"]] for span in row["secrets"]]
        for row in collect_dicts(scanned_df)
    ]
    assert actual == [[url_password], [alphabetic_key], []]


def test_model_learns_context_from_labelled_findings(frame, numbered):
    prefixes = "pin ", "lot "
    rows = [
        (prefix, f"{n}77qq", "", prefix == "pin ")
        for n in range(1000, 1200)
        for prefix in prefixes
    ]
    findings_df = frame(
        "before string, candidate string, after string, is_secret boolean", *rows
    )
    model = train_secret_model(numbered(), findings_df, augmented=0)
    pin_prob, lot_prob = model.probabilities(
        [Finding(prefix, "123477qq", "") for prefix in prefixes]
    )
    assert pin_prob > 0.9 and lot_prob < 0.1
    with pytest.raises(SettingsError):
        train_secret_model(numbered(), findings_df.filter("is_secret"), augmented=0)


def test_min_recall_holds_for_all_labelled_secrets_despite_sampling(frame, numbered):
    secrets = [Finding("door code ", f"{n}-{n + 4000}", "") for n in range(100, 600)]
    schema = "before string, candidate string, after string, is_secret boolean"
    findings_df = frame(schema, *((*secret, True) for secret in secrets))
    model = train_secret_model(numbered(), findings_df, min_recall=0.9, max_findings=1)
    assert (model.probabilities(secrets) >= model.threshold).mean() >= 0.9
    assert (model.probabilities(secrets) >= model.threshold + 1e-4).mean() < 0.9


def test_report_spans_and_checksums_match_reference(spark, sample_dir):
    texts = dict(collect_tuples(plans.documents(spark, sample_dir), "doc_id", "text"))
    for row in collect_dicts(plans.document_secrets(spark, sample_dir)):
        expected = ",".join(
            "{}:{}:{}".format(*span) for span in reference_spans(texts[row["doc_id"]])
        )
        assert row["spans"] == expected and row["n_hex"] == expected.count("hex")
        assert row["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
