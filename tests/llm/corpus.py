"""Synthetic test documents and shared pure-Python test helpers."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import Column, concat, lit

from tests.support import make_dataframe

COLUMNS = "doc_id long, text string, source string, lang string, n_chars long"
# Names that collide with the operators' internal columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "key",
    "count",
    "group",
    "start",
    "end",
    "value",
    "node",
    "stream",
    "words",
    "line",
    "a.b c",
)
EDGE_CASE_TEXTS = (
    None,
    None,
    "",
    "",
    " \t\r\n\v\f",
    "One",
    "oNE",
    "one two",
    "É é\xa0É",
    "é é\xa0é",
    "🔥 \0 x\n\n🔥 \0 x",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text of ``num_words`` random words, each with one to four syllables."""
    syllables = "ba de fi go ku la me ni po ru sa té vi wo zü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + 1] = generate_text(rng, rng.randrange(3)).split()
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build (id, text, source) rows, adding edge-case texts, duplicate rows, a duplicate ID and null IDs."""
    rows = [
        (3 * n - 7, text, [None, "", "hot", "hot", "é"][n % 5])
        for n, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [
        *rows,
        rows[0],
        rows[-1],
        (rows[1][0], rows[2][1], "hot"),
        (None, rows[3][1], None),
        (None, "no id", "é"),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    *output_columns: str,
    columns: str = COLUMNS,
) -> DataFrame:
    """Build a multi-partition DataFrame with passthrough columns and placeholder output columns to be overwritten."""
    return (
        make_dataframe(spark, rows, columns)
        .repartition(3)
        .withColumns({n: lit("x") for n in (*PASSTHROUGH_COLUMNS, *output_columns)})
    )


def passthrough_columns_unchanged() -> Column:
    """Return a predicate that is true where the passthrough columns are unchanged."""
    return concat(*(f"`{name}`" for name in PASSTHROUGH_COLUMNS)) == "x" * len(
        PASSTHROUGH_COLUMNS
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return the minimum ID in each row's connected component and the row's degree, by checking every pair."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for i, j in combinations(range(len(ids)), 2):
        if has_edge(i, j):
            degrees[i] += 1
            degrees[j] += 1
            if j not in components[i]:
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    min_ids = (
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    )
    return list(zip(min_ids, degrees))
