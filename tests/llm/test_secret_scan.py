"""Secret scanning tests. All credentials here are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from aeromart.llm.queries import document_secrets
from aeromart.llm.secret_scan import CLASSES, max_window_entropy, scan_secrets
from aeromart.sources.readers import input_path
from tests.llm.corpus import EDGE_CASE_DOCS, doc, documents, read_input_rows
from tests.support import to_multiset, collect_multiset, physical_plan

HEX = "3f9a0c71e5b2486d9c0e7a14f6b8d253"
HIGH_ENTROPY_TOKEN = "q7Zp2Xv9Lm4Rt8Wk1Ny6Bc3Hd5Jf0Gs"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def brute_force(row):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, regex, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(regex, row["text"] or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    ]
    return row["doc_id"], *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def collect_findings(spark, texts, **scan_options):
    docs = documents(spark, [doc(i, text) for i, text in enumerate(texts)])
    rows = sorted(scan_secrets(docs, **scan_options).collect())
    return [[finding[:3] for finding in row.findings] for row in rows]


def test_edge_cases_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "toKen",
        "=",
        " : ",
        '"',
        "😀",
        "abc",
        HEX[:12],
        "AKIA",
        "Q7" * 4,
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(200)]
    texts += ["token=token = abcdefgh", f"é{HEX} " * 700, "f" * 23, "AKIA" + "A" * 15]
    rows = [*EDGE_CASE_DOCS, *[doc(100 + i, text) for i, text in enumerate(texts)]]
    documents(spark, rows).write.parquet(input_path(tmp_path, "documents"))
    result = document_secrets(spark, str(tmp_path))
    assert collect_multiset(result.drop("spans")) == to_multiset(map(brute_force, rows))


def test_query_matches_brute_force_without_python_udfs_or_shuffle(spark, sample_data):
    result = document_secrets(spark, sample_data)
    assert collect_multiset(result.drop("spans")) == to_multiset(
        map(brute_force, read_input_rows(sample_data))
    )
    assert result.where("spans <> '' AND n_assign + n_access + n_hex = 0").count() == 0
    assert not re.search("Exchange|Python|Arrow|Pandas", physical_plan(result))


@pytest.mark.parametrize("chars", CLASSES, ids=lambda chars: chars.kind)
def test_sliding_window_entropy_matches_brute_force(spark, chars):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng, size = random.Random(1), chars.window
    texts = [
        "".join(rng.choices(chars.alphabet[-i - 1 :], k=size + 3 * i))
        for i in range(40)
    ]
    docs = documents(spark, [doc(0, text) for text in texts])
    for text, max_entropy in docs.select(
        "text", max_window_entropy(col("text"), chars)
    ).collect():
        windows = [text[i : i + size] for i in range(len(text) - size + 1)]
        assert max_entropy == pytest.approx(max(map(entropy, windows)), abs=1e-6)


def test_detects_high_entropy_substring_in_low_entropy_text(spark):
    assert collect_findings(
        spark,
        [
            f"😀 {HIGH_ENTROPY_TOKEN}.",
            "z" * 99 + HIGH_ENTROPY_TOKEN + "z" * 99,
            "z1" * 99,
        ],
    ) == [
        [("entropy_base64", 2, 33)],
        [("entropy_base64", 0, 229)],
        [],
    ]


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    false_positives = [
        "docs/quick-brown/jumpy_vixen/2024",
        "buildQuickJumpyFoxWatcherGizmo",
        f"EXAMPLE{HIGH_ENTROPY_TOKEN}",
    ]
    assert collect_findings(spark, false_positives) == [[], [], []]
    assert all(collect_findings(spark, false_positives, allow_list=[]))
    assert collect_findings(spark, [f"token={HEX}"], allow_list=[HEX]) == [
        [("assign", 0, 38), ("hex", 6, 38)]
    ]


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark):
    texts = [
        '😀 Api_Key" : "abcdef" x',
        "password = abcde",
        "secret=abcde token=abcdef",
    ]
    assert collect_findings(spark, texts) == [
        [("assign", 2, 20)],
        [],
        [("assign", 13, 25)],
    ]


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).count() == 0
