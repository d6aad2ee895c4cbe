"""Tests for secret detection. All keys, passwords and hosts are fake test values."""

import hashlib
import random
import re

from rentloom.llm.credentials import find_secrets
from rentloom.llm.queries import secret_spans
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from tests.support import get_physical_plan, collect_sorted_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "madeUp1Secret2For3The4Tests"

# Patterns from the specification, as (regex, capture group, minimum length of that group).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

LINKED_CREDENTIAL_CASES = {
    FAKE_SECRET: [],
    "user=alice": [],
    "pwd=x1! and nothing else": [],
    "user=alice host=db.example": [],
    f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_SECRET),
    ],
    f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_SECRET),
    ],
    f"{FAKE_SECRET}{' ' * 201}{FAKE_ACCESS_KEY}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
    "[one]\nuser=alice\n[two]\npwd=x1!": [],
    "🏡 Server=db.example:1433;Uid=alice;Pwd=x1!": [
        ("endpoint", "db.example:1433"),
        ("account", "alice"),
        ("passphrase", "x1!"),
    ],
    "redis://cache.example:6379 pin: 1234": [
        ("endpoint", "redis://cache.example:6379"),
        ("passphrase", "1234"),
    ],
    f"client_id: app-7\npassword: {FAKE_SECRET}": [
        ("account", "app-7"),
        ("assign", FAKE_SECRET),
    ],
    "postgres://alice:x1!@db.example/shop": [("url_login", "x1!")],
}


def reference_row(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
    )


def test_base_spans_match_reference_patterns_on_edge_case_and_random_texts(
    spark, tmp_path
):
    rng = random.Random(7)
    fragments = [
        *"=:'\" \n🏡é",
        "\n\n",
        "token",
        "ToKen=",
        "to\u212aen=",
        "api_key:",
        "passwd",
        "AKIA",
        FAKE_ACCESS_KEY,
        "user=",
    ]
    fragments += ["abc", "0123456789ab", "deadbeefdeadbeef", FAKE_SECRET]
    texts = [
        *EDGE_CASE_TEXTS,
        "token:token:abcdefgh",
        "x " * 300_000 + "token=abcdef user=alice " * 5000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    rows = [
        *enumerate(texts),
        (None, FAKE_ACCESS_KEY),
        (999, FAKE_ACCESS_KEY),
        (999, FAKE_ACCESS_KEY),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    result_df = secret_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_physical_plan(result_df))

    def filter_base_spans(spans):
        return ",".join(
            span
            for span in spans.split(",")
            if span.partition(":")[0] in REFERENCE_PATTERNS
        )

    expected = (reference_row(*row) for row in rows)
    assert collect_sorted_rows(
        (*row[:-1], filter_base_spans(row.spans)) for row in result_df.collect()
    ) == collect_sorted_rows(expected)


def test_weak_matches_require_a_nearby_complementary_match(spark):
    texts = list(LINKED_CREDENTIAL_CASES)
    actual = {
        texts[doc_id]: [
            (secret.kind, texts[doc_id][secret.value_start : secret.end])
            for secret in secrets
        ]
        for doc_id, secrets in find_secrets(
            documents(spark, enumerate(texts))
        ).collect()
    }
    assert actual == LINKED_CREDENTIAL_CASES


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_secrets(documents(spark, []))) == []
