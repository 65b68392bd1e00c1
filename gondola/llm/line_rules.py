"""Quality rules for repetition within a document and boilerplate shared across documents from the same host.

Menus, footers and notices appear as lines common to many documents from one host. These lines are removed, and
documents with too little remaining content are rejected. All rules use built-in Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    flatten,
    greatest,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from gondola.functions.evaluation import let
from gondola.llm.frames import (
    WORD,
    join_annotations,
    save,
    temp_column_name,
    split_join,
    text_or_empty,
    words,
)

_SYMBOL = r"[#*$%&|<>]"
_TRIGRAM_FIELDS = ("first", "second", "third")


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate if it appears in more than ``line_documents`` of a host's documents, or in at least
    ``line_evidence`` and more than ``line_percent`` of them. A document fails the base rules if it has fewer than
    ``words`` words or more than ``repeat_percent`` of them are in repeated trigrams. It is also rejected if
    boilerplate removal leaves fewer than ``kept_words`` words or less than ``kept_percent`` of the original count.
    """

    line_documents: int = 10
    line_evidence: int = 3
    line_percent: int = 30
    words: int = 50
    repeat_percent: int = 50
    kept_words: int = 20
    kept_percent: int = 30


def apply_rules(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Add text statistics, ``base_failed``, ``n_removed_lines``, ``n_kept_words``, ``clean_text`` and ``kept``.

    Lines are normalized for case, whitespace and digits before comparison. Exact duplicates count as one document, so
    a page that was crawled repeatedly is not mistaken for boilerplate. Documents with a null host are grouped together.
    A null or empty text has no words and is not kept. See ``add_text_statistics`` for the statistics columns.
    """
    page_key = unhex(
        md5(concat(xxhash64(host_col).cast("string"), lit(" "), text_or_empty()))
    )
    removals = _find_boilerplate(_hash_lines(docs, page_key, host_col), thresholds)
    n_words = col("n_words")
    base_failed = (n_words < thresholds.words) | (
        100 * col("n_repeat_words") > thresholds.repeat_percent * n_words
    )

    def result_columns(removal: Column) -> dict[str, Column]:
        n_kept_words = n_words - zeroifnull(removal["n_words"])
        too_few_words = (n_kept_words < thresholds.kept_words) | (
            100 * n_kept_words < thresholds.kept_percent * n_words
        )
        return {
            "base_failed": base_failed,
            "n_removed_lines": zeroifnull(array_size(removal["line_nos"])).cast("long"),
            "n_kept_words": n_kept_words,
            "clean_text": when(removal.isNull(), col("text")).otherwise(
                _remove_lines(removal["line_nos"])
            ),
            "kept": ~base_failed & ~too_few_words,
        }

    return join_annotations(
        add_text_statistics(docs), page_key, removals, result_columns
    )


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five counts computed independently for each document.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    """
    words_col = temp_column_name()
    lines_col = temp_column_name()
    trigrams_col = temp_column_name()
    lines_with_words = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD)
    )
    counts = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": regexp_count(text_or_empty(), lit(_SYMBOL)),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": _count_words_in_repeated_trigrams(col(trigrams_col)),
    }
    return (
        docs.withColumns(
            {words_col: words(text_or_empty()), lines_col: lines_with_words}
        )
        .withColumn(trigrams_col, _sorted_trigrams(col(words_col)))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop(words_col, lines_col, trigrams_col)
    )


def _sorted_trigrams(tokens: Column) -> Column:
    """Return all word trigrams with their ``start`` positions, sorted so that duplicates are adjacent."""
    count = greatest(size(tokens) - len(_TRIGRAM_FIELDS) + 1, lit(0))
    shifted = [
        F.slice(tokens, shift + 1, count).alias(name)
        for shift, name in enumerate(_TRIGRAM_FIELDS)
    ]
    return sort_array(
        arrays_zip(*shifted, F.slice(sequence(lit(0), count), 1, count).alias("start"))
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def equals_previous(i: Column) -> Column:
        first, second, third = (
            trigrams[i][name] == trigrams[i - 1][name] for name in _TRIGRAM_FIELDS
        )
        return third & second & first

    def word_positions(i: Column) -> Column:
        return array(
            *(
                trigrams[i - lag]["start"] + shift
                for lag in (0, 1)
                for shift in range(len(_TRIGRAM_FIELDS))
            )
        )

    duplicate_indices = F.filter(sequence(lit(1), size(trigrams) - 1), equals_previous)
    return when(
        size(trigrams) > 1,
        size(array_distinct(flatten(transform(duplicate_indices, word_positions)))),
    ).otherwise(0)


def _hash_lines(docs: DataFrame, page_key: Column, host_col: str) -> DataFrame:
    """Return one narrow, hashed row per line that contains a word, so that later stages do not need the text."""
    pages = docs.select(
        page_key.alias("key"),
        xxhash64(host_col).alias("host"),
        text_or_empty().alias("text"),
    )
    lines = pages.select(
        "key", "host", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    normalized = regexp_replace(lower(concat_ws(" ", "words")), "[0-9]+", "0")
    hashed = lines.withColumn("words", words(col("line"))).select(
        "key",
        "host",
        "line_no",
        xxhash64(normalized).alias("line_hash"),
        size("words").alias("n_words"),
    )
    return save(hashed, "lines").where(col("n_words") > 0)


def _find_boilerplate(lines: DataFrame, thresholds: RuleThresholds) -> DataFrame:
    """Return the ``line_nos`` to remove and their total ``n_words`` for each page that contains boilerplate."""
    host_sizes = lines.groupBy("host").agg(
        count_distinct("key").alias("host_documents")
    )
    doc_count = col("documents")
    exceeds_host_share = (doc_count >= thresholds.line_evidence) & (
        100 * doc_count > thresholds.line_percent * col("host_documents")
    )
    line_counts = lines.groupBy("host", "line_hash").agg(
        count_distinct("key").alias("documents")
    )
    candidates = line_counts.where(
        doc_count >= min(thresholds.line_evidence, thresholds.line_documents + 1)
    )
    boilerplate = split_join(candidates, host_sizes, "host").where(
        (doc_count > thresholds.line_documents) | exceeds_host_share
    )
    removed_lines = (
        split_join(lines, boilerplate, ["host", "line_hash"], "semi")
        .select("key", "line_no", "n_words")
        .distinct()
    )
    return removed_lines.groupBy("key").agg(
        collect_list("line_no").alias("line_nos"), F.sum("n_words").alias("n_words")
    )


def _remove_lines(line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return let(split("text", "\n"), join_remaining_lines)
