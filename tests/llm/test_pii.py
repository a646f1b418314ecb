"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from gridweek.llm.crf import PackedSequences, Crf
from gridweek.llm.pii import PiiTagger
from gridweek.llm.pii_examples import generate_labelled_examples
from gridweek.llm.pii_patterns import PII_KINDS, find_pattern_spans
from gridweek.llm.queries import build_pii_report
from gridweek.llm.support.ragged import Ragged
from tests.llm.corpora import documents, prose, with_edge_case_texts

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# PII spans are annotated as <kind:value>.
ANNOTATED_SAMPLES = """
Write to <email:jo.doe@example.org> before Friday.
Contact: <email:sales-team@mail.example.com>, or ask at the desk.
My address is <email:kim [at] example.net> if you need it.
Reply-To: <email:A.Person+news@example.co.uk>
Send the form to <email:office_12@example.de>. We meet @ 10 in room 4.
The server at <ip:192.0.2.17> did not answer.
Blocked <ip:203.0.113.250>, <ip:198.51.100.3> and two more.
It resolves to <ip:2001:db8::8a2e:370:7334> since Monday.
ping <ip:10.0.0.1> after updating to v2.4.11
Build 10.0.19045.2965 fixes it, unlike 1.2.3 before.
card <card:4111 1111 1111 1111> 12/25
Please charge <card:5555 5555 5555 4444> 08/2027 123 today.
Paid with <card:3782 822463 10005> 1234 at the till.
Visa <card:4012-8888-8888-1881> 03/29 was declined.
Card number: <card:6011111111111117>, thank you.
Order 55 <card:4242 4242 4242 4242> is on hold.
Use <card:5105 1051 0510 5100> for the test.
Results for 2019 2020 2021 2022 are attached.
The tracking code is 1234567890123456 for now.
Call <phone:415 555 0134> after six.
You can reach me on <phone:(212) 555-0187>.
Tel: <phone:+44 20 7946 0958>
Our office, <phone:020 7946 0321>, is closed today.
Text <phone:312-555-0142> or <phone:646.555.0199> instead.
Toll free <phone:1-800-555-0175> all week.
Appelez le <phone:01 99 00 12 34> demain.
Mobile <phone:07700 900123> only.
Dial <phone:+1 (303) 555-0116> 24 hours a day.
Fax <phone:206-555-0100> if all else fails.
part no. 512-300-1200 is out of stock
On 2024-03-18 at 14:30 we sold 1,250 units for $3,499.00 each.
ISBN 978-3-16-148410-0, pages 120-135 (2004).
Sizes 100 200 300 400 and scores 12 15 18 21 30.
""".strip().splitlines()


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(map(int, str(int(digit) * (1 + i % 2))))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_pattern_spans(text: str) -> list:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 10 <= len(digits) <= 15,
        ),
    }
    matches = (
        (kind, match, check)
        for kind, (pattern, check) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, check in matches
        if check(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def examples(seed: int, count: int) -> list[tuple]:
    """Generate labelled lines containing a local phone number (which no regex matches) or a non-PII number."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        template = rng.choice(
            ["(###) ###-####", "###-###-####", "####-##-##", "(####)", "###"]
        )
        value = re.sub("#", lambda _: str(rng.randrange(10)), template)
        prefix = f"{prose(rng, rng.randrange(6))} ".lstrip()
        spans = (
            [("phone", len(prefix), len(prefix) + len(value))]
            if len(template) > 10
            else []
        )
        rows.append(
            (
                f"{prefix}{value}{rng.choice(',. ')} {prose(rng, rng.randrange(6))}",
                spans,
            )
        )
    return rows


@pytest.fixture(scope="module")
def tagger(spark) -> PiiTagger:
    malformed = [
        (None, None),
        ("no list", None),
        ("odd spans", [None, (None, 0, 3), ("phone", None, 2), ("phone", 50, 60)]),
    ]
    return PiiTagger.fit(
        spark.createDataFrame(examples(0, 300) + malformed, LABELLED_SCHEMA)
    )


@pytest.fixture
def small_field() -> tuple[Crf, PackedSequences, Ragged]:
    rng = np.random.default_rng(1)
    tokens = Ragged.from_rows(
        [rng.integers(0, 4, length) for length in (3, 1, 5, 2, 5, 4)], np.int64
    )
    emission = rng.normal(size=(5, 6, 3)) * (np.arange(6) > 0)[:, None] / 3
    crf = Crf(emission, 2 * rng.normal(size=(3, 3)), rng.normal(size=3))
    return crf, PackedSequences(tokens, rng.integers(1, 6, (4, 2))), tokens


def score_all_paths(crf: Crf, sequences: PackedSequences, tokens: Ragged) -> list[dict]:
    scores = crf.token_scores(sequences)[np.argsort(sequences.order)]
    return [
        {
            path: scores[range(start, end), path].sum()
            + sum(crf.transition[pair] for pair in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        for start, end in pairwise(tokens.offsets)
    ]


def test_viterbi_matches_brute_force(small_field):
    crf, sequences, _ = small_field
    expected = [
        label
        for paths in score_all_paths(*small_field)
        for label in max(paths, key=paths.get)
    ]
    assert crf.decode(sequences).tolist() == expected


def test_loss_matches_brute_force_and_gradient_matches_finite_differences(small_field):
    crf, sequences, tokens = small_field
    labels = Ragged(np.arange(len(tokens.values)) % 3, tokens.offsets)
    one_hot = np.eye(3)[labels.values[sequences.order]]
    loss, gradient = crf.loss_and_gradient(sequences, one_hot)
    paths = enumerate(score_all_paths(*small_field))
    assert loss == pytest.approx(
        sum(
            np.logaddexp.reduce([*p.values()]) - p[tuple(labels.row(n))]
            for n, p in paths
        )
    )
    weights = crf.start, crf.transition, crf.emission
    perturbed_loss, _ = Crf(
        *(w * (1 + 1e-7) for w in reversed(weights))
    ).loss_and_gradient(sequences, one_hot)
    assert (perturbed_loss - loss) / 1e-7 == pytest.approx(
        gradient @ np.concatenate(weights, axis=None), rel=1e-4
    )


def test_patterns_match_reference_on_random_texts():
    rng, seen_kinds = random.Random(7), set()
    fragments = [
        *"..@@+-() é_",
        "a",
        "b.c",
        "1",
        "1.2",
        ".03",
        "256",
        "0000",
        "4242 4242",
        "+4",
        "123456",
    ]
    for _ in range(8000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert find_pattern_spans(text) == reference_pattern_spans(text)
        seen_kinds.update(kind for kind, _, _ in find_pattern_spans(text))
    assert len(seen_kinds) == 4


def test_patterns_run_in_linear_time():
    assert (
        find_pattern_spans(
            "a" * 10**6
            + " "
            + "1" * 10**6
            + " "
            + "9" * 5000
            + ".1.1.1"
            + " @a.b" * 10**5
        )
        == []
    )


def test_tagger_detects_held_out_spans(tagger):
    texts, expected = zip(*examples(1, 300))
    predicted = [
        [span[:3] for span in spans] for spans in tagger.spans(pa.array(texts))
    ]
    assert np.mean([a == b for a, b in zip(predicted, expected)]) >= 0.98


def test_tagger_trained_on_builtin_examples_has_high_precision_and_recall(spark):
    annotation_pattern = re.compile(r"<(\w+):([^>]*)>")
    texts = [annotation_pattern.sub(r"\2", line) for line in ANNOTATED_SAMPLES]
    spans = PiiTagger.fit(generate_labelled_examples(spark)).spans(pa.array(texts))

    predicted = {
        (kind, text[start:end])
        for text, text_spans in zip(texts, spans)
        for kind, start, end, _ in text_spans
    }
    expected = {
        span for line in ANNOTATED_SAMPLES for span in annotation_pattern.findall(line)
    }
    assert ("card", "4111 1111 1111 1111") in predicted
    for kind in PII_KINDS:
        n_correct, n_predicted, n_expected = (
            sum(span[0] == kind for span in group)
            for group in (predicted & expected, predicted, expected)
        )
        assert n_correct >= 0.9 * n_predicted and n_correct >= 0.9 * n_expected, (
            predicted ^ expected
        )


def test_no_false_positives_on_long_out_of_distribution_lines(tagger):
    line = prose(random.Random(2), 3000)
    assert (
        tagger.spans(
            pa.array([line, line.upper().replace(" ", "!! "), line.replace(" ", " | ")])
        )
        == [[]] * 3
    )


def test_redact_returns_every_row_and_leaves_clean_text_unchanged(spark, tagger):
    pii_text = "é " * 40_000 + "call (555) 010-9999.\nor a.1@example.org, 10.0.0.1"
    texts = with_edge_case_texts(["first", pii_text])
    docs = documents(spark, texts)
    redacted = {pii_text: "é " * 40_000 + "call <PHONE>.\nor <EMAIL>, <IP>"}
    expected = [
        (row.doc_id, redacted.get(row.text, row.text)) for row in docs.collect()
    ]
    assert list(map(tuple, tagger.redact(docs).collect())) == expected
    assert tagger.find(documents(spark, {})).collect() == []


def test_report_includes_pattern_matches_without_labels(spark):
    docs = spark.createDataFrame(
        [(1, "😀 1.2.3.4@b.c +1 555 010 9999"), (2, None)], "doc_id long, text string"
    )
    report = build_pii_report(docs, spark.createDataFrame([], LABELLED_SCHEMA))
    assert report.where("base_sha256 = sha2(spans, 256)").drop(
        "base_sha256"
    ).collect() == [
        (1, 1, 1, 0, 1, "email:2:13,ip:2:9,phone:14:29"),
        (2, 0, 0, 0, 0, ""),
    ]
