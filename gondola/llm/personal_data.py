"""Detect and mask personal data (PII) by bootstrapping context patterns, using only built-in Spark expressions.

Four kinds of identifier are matched by regex and serve as seeds. Their surrounding tokens become context patterns,
each scored by the confidence of the identifiers it matches. Trusted patterns promote other candidate identifiers,
which in turn support new patterns (Agichtein and Gravano, "Snowball", 2000).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from gondola.functions.evaluation import let
from gondola.llm.frames import join_annotations, save, split_join, text_hash

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long runs.
_PII_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Candidate identifier: a token containing a digit or an at sign, plus any trailing digit groups.
    DISCOVERED_KIND: r"(?<![\w@])(?<![\w@][./-])(?:[A-Za-z_]++[./-]?+)*+[0-9@][\w@]*+(?:[./-][\w@]++|\x20[0-9]++\b)*+",
}
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARS = 64
_CONTEXT_TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapping new identifiers from the seeds.

    A pattern is trusted if it matches at least ``min_support`` known identifiers and the mean confidence of all its
    matches reaches ``min_confidence``. A discovered identifier's confidence is scaled by ``damping`` to limit drift.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    damping: float = 0.9


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and exclusive ``end`` of each PII match, with offsets in code points.

    Spans are ordered by kind (``SEED_KINDS`` order, then discovered identifiers) and then by start. Seeds of different
    kinds may overlap; a discovered span never overlaps another span. A null or empty text has no spans. Duplicate
    texts and repeated identifiers add no evidence.
    """

    def span_columns(annotation: Column) -> dict[str, Column]:
        return {"spans": coalesce(annotation["spans"], array().cast(_SPANS_TYPE))}

    kinds = lit(list(_PII_REGEXES))
    sorted_spans = sort_array(
        collect_list(struct(array_position(kinds, col("kind")), "kind", "start", "end"))
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return join_annotations(
        docs,
        text_hash(),
        _find_spans(docs, bootstrap).groupBy("key").agg(spans.alias("spans")),
        span_columns,
    )


def mask_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Null texts and texts without spans are unchanged. A span nested in another gets no placeholder of its own.
    """
    span_window = Window.partitionBy("key").orderBy("start", desc("end"), "kind")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    redactions = (
        _find_spans(docs, bootstrap)
        .withColumn("resume", zeroifnull(F.max("end").over(preceding_window)))
        .where(col("end") > col("resume"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("resume", "start", "kind"))).alias("cuts"),
            F.max("end").alias("end"),
        )
    )

    def mask_text(annotation: Column) -> dict[str, Column]:
        # Slicing a character array is linear in the slice length, whereas each substring would scan from the start.
        def mask_span(characters: Column, span: Column) -> Column:
            prefix = F.slice(
                characters,
                span["resume"] + 1,
                greatest(span["start"] - span["resume"], lit(0)),
            )
            return concat(
                array_join(prefix, ""), lit("["), upper(span["kind"]), lit("]")
            )

        segments = let(
            split("text", ""),
            lambda chars: transform(
                annotation["cuts"], lambda span: mask_span(chars, span)
            ),
        )
        masked_text = concat(
            array_join(segments, ""), substr("text", annotation["end"] + 1)
        )
        return {"text": when(annotation.isNull(), col("text")).otherwise(masked_text)}

    return join_annotations(docs, text_hash(), redactions, mask_text)


def _find_spans(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return the spans of seeds and discovered identifiers in each distinct text."""
    mentions = save(_extract_mentions(docs), "mentions")
    is_seed = col("kind") != DISCOVERED_KIND
    discovered = mentions.where(~is_seed).join(
        _discover_identifiers(mentions, bootstrap), "instance", "semi"
    )
    return (
        mentions.where(is_seed)
        .unionByName(discovered)
        .select("key", "kind", "start", "end")
    )


def _find_regex_matches(docs: DataFrame) -> DataFrame:
    """Return every regex match in each distinct text, with its context and its offset from the previous match."""

    def extract_matches(kind: str) -> Column:
        values = regexp_extract_all("text", lit(_PII_REGEXES[kind]), 0)

        def build_match(gaps: Column, value: Column, index: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                index.alias("place"),
                value.alias("value"),
                (length(gaps[index]) + length(value)).alias("advance"),
                F.right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        return let(
            split("text", _PII_REGEXES[kind]),
            lambda gaps: transform(
                values, lambda value, index: build_match(gaps, value, index)
            ),
        )

    texts = docs.where(col("text").rlike("[0-9@]")).select(
        text_hash().alias("key"), "text"
    )
    return texts.select(
        "key", inline(concat(*map(extract_matches, _PII_REGEXES)))
    ).distinct()


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return valid seeds and the candidate identifiers that overlap no seed. Values are kept only as hashes."""
    valid_matches = (
        _find_regex_matches(docs)
        .repartition("key")
        .withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("key", "kind").orderBy("place")),
        )
        .withColumn("start", col("end") - length("value"))
        .where(_is_valid(col("kind"), col("value")))
    )
    is_seed = col("kind") != DISCOVERED_KIND
    text_window = Window.partitionBy("key")
    last_seed_end = F.max(when(is_seed, col("end"))).over(text_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        text_window.orderBy(desc("start"))
    )
    overlaps_seed = coalesce(
        (last_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    return (
        valid_matches.withColumn("touches_seed", overlaps_seed)
        .where(is_seed | ~col("touches_seed"))
        .select(
            "key",
            "kind",
            "start",
            "end",
            xxhash64("value").alias("instance"),
            _context_pattern_hashes().alias("patterns"),
        )
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(
            kind == "card", when(length(digits).between(13, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == DISCOVERED_KIND, length(value) >= _MIN_IDENTIFIER_LENGTH)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    weighted = transform(reversed_digits, lambda digit, index: digit * (1 + index % 2))
    return (
        aggregate(
            weighted, lit(0), lambda acc, term: acc + term - 9 * (term > 9).cast("int")
        )
        % 10
        == 0
    )


def _context_pattern_hashes() -> Column:
    """Hash a mention's context patterns: one, two and three tokens before it, two after it, and one on each side."""
    before, after = (
        regexp_extract_all(lower(side), lit(_CONTEXT_TOKEN), 0)
        for side in ("before", "after")
    )

    def hash_context(n_before: int, n_after: int) -> Column:
        left = [
            try_element_at(before, lit(-offset)) for offset in range(1, n_before + 1)
        ]
        right = [get(after, offset) for offset in range(n_after)]
        is_complete = (size(before) >= n_before) & (size(after) >= n_after)
        return when(is_complete, xxhash64(lit(n_before), *left, *right))

    return array_compact(
        array(
            hash_context(1, 0),
            hash_context(2, 0),
            hash_context(3, 0),
            hash_context(0, 2),
            hash_context(1, 1),
        )
    )


def _discover_identifiers(mentions: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return the instances matched by trusted patterns, alternately scoring each side of the pattern-instance graph."""
    edges = mentions.select("instance", "kind", explode("patterns").alias("pattern"))
    is_seed = bool_or(col("kind") != DISCOVERED_KIND).alias("is_seed")
    graph = save(edges.groupBy("pattern", "instance").agg(is_seed), "graph")
    # Seed counts per pattern are constant, so the iterations only need to process non-seed edges.
    pattern_counts = graph.groupBy("pattern").agg(
        count("*").alias("instances"), count_if("is_seed").alias("seeds")
    )
    eligible_patterns = pattern_counts.where(col("instances") > bootstrap.min_support)
    candidate_edges = save(
        split_join(graph.where(~col("is_seed")), eligible_patterns, "pattern"),
        "open-edges",
    )

    discovered = candidate_edges.select("instance", lit(0.0).alias("confidence")).limit(
        0
    )
    n_discovered = 0
    for _ in range(bootstrap.iterations):
        precision = (F.max("seeds") + zeroifnull(F.sum("confidence"))) / (
            F.max("instances") + 1
        )
        trusted_patterns = (
            candidate_edges.join(discovered, "instance", "left")
            .groupBy("pattern")
            .agg(
                F.round(precision, 9).alias("trust"),
                (F.max("seeds") + count("confidence")).alias("support"),
            )
            .where(
                (col("support") >= bootstrap.min_support)
                & (col("trust") >= bootstrap.min_confidence)
            )
        )
        noisy_or = 1 - exp(F.sum(log1p(-col("trust"))))
        matches_by_instance = split_join(
            candidate_edges, trusted_patterns, "pattern"
        ).groupBy("instance")
        discovered = save(
            matches_by_instance.agg((bootstrap.damping * noisy_or).alias("confidence")),
            "discoveries",
        )
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return discovered
