import random
import re
from collections import Counter

from gondola.llm import queries, sql
from gondola.llm.line_rules import apply_rules, add_text_statistics
from tests.llm.corpus import (
    passthrough_columns_unchanged,
    documents,
    generate_text,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_matches_sql, sort_rows, rows_of

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A", "\n", "\r\n", " ", "🔥", "<#>", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    rows = with_edge_case_rows([*texts, generate_text(rng, 60_000), "again\n" * 60_000])
    stats_df = add_text_statistics(documents(spark, rows, "n_words")).select(
        "doc_id", *COUNT_COLUMNS, passthrough_columns_unchanged()
    )
    assert rows_of(stats_df) == sort_rows(
        (doc_id, *reference_counts(text), True) for doc_id, text, _ in rows
    )


def test_removes_per_host_boilerplate_and_rejects_documents_left_too_short(spark):
    rng = random.Random(2)
    footer, duplicate_text, unique_text = (generate_text(rng, 60) for _ in range(3))
    cases = []
    for host, n_docs, n_with_footer, is_removed in (
        ("large", 60, 11, True),
        ("other", 60, 10, False),
        (None, 6, 3, True),
    ):
        for i in range(n_docs):
            body = generate_text(rng, 55)
            text = (
                f"{body}\n {footer.upper() if i % 2 else footer}\t{i}"
                if i < n_with_footer
                else body
            )
            cases.append((text, host, body if is_removed else text, True))
    cases += [
        (f"Hi\n\n{footer} 2024\n{footer} 1", "large", "Hi\n", False),
        (f"{footer} 1", "", f"{footer} 1", True),
    ]
    cases += [(duplicate_text, "large", duplicate_text, True)] * 30
    cases += [
        (unique_text, "tiny", unique_text, True),
        (None, "large", None, False),
        ("", None, "", False),
    ]
    rows = [(i // 2 or None, text, host) for i, (text, host, _, _) in enumerate(cases)]
    result = apply_rules(documents(spark, rows, "kept", "host")).select(
        "doc_id", "clean_text", "kept", passthrough_columns_unchanged()
    )
    assert rows_of(result) == sort_rows(
        (row[0], *case[2:], True) for row, case in zip(rows, cases)
    )


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.line_frequency_rules(spark, sample), sample, sql.RULE_RESULTS
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(apply_rules(documents(spark, []))) == []
