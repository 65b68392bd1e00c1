"""All addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import concat_ws, transform

from gondola.llm import queries
from gondola.llm.personal_data import (
    SEED_KINDS,
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpus import (
    passthrough_columns_unchanged,
    documents,
    with_edge_case_rows,
)
from tests.support import sort_rows, rows_of, read_snapshot_rows


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


SEED_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 9 <= len(digits) <= 15,
    ),
}


def reference_seeds(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in SEED_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def collect_detected_spans(docs, config=BootstrapConfig()):
    formatted_spans = transform(
        "spans", lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return rows_of(
        find_personal_data(docs, config).select(
            "doc_id", formatted_spans, passthrough_columns_unchanged()
        )
    )


def test_seeds_are_valid_leftmost_regex_matches(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "0000000000255.0.1.256",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        *"@.+- _a17🔥é\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    rows = with_edge_case_rows(
        [
            *texts,
            "a@b.c_d@e.f",
            "99999999999999999999.1.1.1",
            "🔥 x@y.z 10.0.0.1 " * 4000,
        ]
    )
    expected = [(doc_id, reference_seeds(text), True) for doc_id, text, _ in rows]
    assert collect_detected_spans(
        documents(spark, rows, "spans"), BootstrapConfig(iterations=0)
    ) == sort_rows(expected)


def test_long_runs_do_not_cause_quadratic_time_or_stack_overflow(spark):
    texts = [
        "a" * 400_000 + " @",
        "1" * 400_000,
        "1 " * 200_000,
        "a-" * 200_000 + " 1",
        "x@y" + ".z" * 200_000,
    ]
    detections = collect_detected_spans(documents(spark, enumerate(texts)))
    assert [spans for _, spans, _ in detections] == [[], [], [], [], ["email:0:400003"]]


def test_bootstrapping_iteratively_discovers_identifiers_from_seed_contexts(spark):
    seed_texts = [f"please reach me at user{i}@example.org" for i in range(30)]
    handles = [f"handle_{i}77" for i in range(6)]
    identifier_texts = [f"or reach me at {handle}" for handle in handles]
    identifier_texts += [f"customer ref: {value}" for value in [*handles, "ZX-99812"]]
    non_pii_texts = [f"built in series {1000 + i}-A1" for i in range(10)] + [
        "reach me at home",
        "reach me at 9",
    ]
    docs = documents(spark, enumerate([*seed_texts, *identifier_texts, *non_pii_texts]))

    def find_flagged_indices(iterations):
        detections = collect_detected_spans(
            docs, BootstrapConfig(iterations=iterations)
        )
        return [
            doc_id - len(seed_texts)
            for doc_id, spans, _ in detections
            if "identifier" in "".join(spans)
        ]

    assert find_flagged_indices(1) == list(range(len(identifier_texts) - 1))
    assert find_flagged_indices(3) == list(range(len(identifier_texts)))


def test_masking_replaces_only_detected_spans(spark):
    expected_by_text = {
        "🔥 a@b.co, 10.0.0.1 é 4111111111111111!": "🔥 [EMAIL], [IP] é [CARD]!",
        "x@10.0.0.1": "[EMAIL]",
        "call +1 555 010 9999a@b.co now": "call [PHONE][EMAIL] now",
        "Version 2.0, page 1234567": "Version 2.0, page 1234567",
        "": "",
        None: None,
    }
    rows = [*enumerate(expected_by_text), *enumerate(expected_by_text)]
    masked_df = mask_personal_data(documents(spark, rows)).select(
        "doc_id", "text", passthrough_columns_unchanged()
    )
    assert rows_of(masked_df) == sort_rows(
        (doc_id, expected_by_text[text], True) for doc_id, text in rows
    )


def test_query_seed_counts_and_digests_match_reference_on_sample(spark, sample):
    docs = sorted(
        read_snapshot_rows(sample, "documents"), key=lambda doc: doc["doc_id"]
    )
    rows = rows_of(queries.personal_data_spans(spark, sample))
    for doc, (doc_id, *counts, digest, spans, n_discovered) in zip(
        docs, rows, strict=True
    ):
        seeds = ",".join(reference_seeds(doc["text"]))
        assert (doc_id, counts) == (
            doc["doc_id"],
            [seeds.count(f"{kind}:") for kind in SEED_KINDS],
        )
        assert digest == hashlib.sha256(seeds.encode()).hexdigest()
        assert spans.startswith(seeds) and spans.count("identifier") == n_discovered


def test_empty_input_returns_no_rows(spark):
    assert collect_detected_spans(documents(spark, [])) == []
