"""Brand extraction from product descriptions.

For each word, training counts the distinct brands that contain it and the distinct brands whose descriptions contain
it outside the brand span. Unseen words back off to their suffix, and unseen suffixes to the prior that a new word is
part of a brand. The prediction is the contiguous token span with the highest total log-odds.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    contains,
    count,
    explode,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    stack,
    struct,
    xxhash64,
)

from gondola.functions.text import fold
from gondola.learning.examples import select_unanimous_labels
from gondola.operators.joins import lookup_join
from gondola.session import materialize

# Matches a word or a single symbol. Leading whitespace is kept so adjacent tokens concatenate to an exact substring.
_TOKEN_PATTERN = r"(?U)\G\s*+(?:[\p{L}\p{M}\p{N}]++|\S)"
_LEADING_SPACE = r"(?U)^\s+"
_SUFFIX_LENGTH = 3
_FALLBACK_FEATURE = "any"
_POINTS_PER_LOG_ODDS = 1000


def brand_examples(classified: DataFrame) -> DataFrame:
    """Return the items that have exactly one distinct brand label and contain it in their text."""
    return select_unanimous_labels(classified, nullif("marca", lit(""))).where(
        contains("item", "label")
    )


@dataclass(frozen=True)
class BrandTagger:
    """Brand tagger backed by a table of features (``cue``: word, suffix or fallback) and scaled log-odds (``points``)."""

    cues: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, model_dir: str) -> "BrandTagger":
        """Train on ``item`` and the brand it contains, ``label``, and save the model to a new directory."""
        segments = array(replace("item", "label", lit(" ")), "label")
        occurrences = (
            examples.select(
                fold("label").alias("brand"),
                posexplode(segments).alias("inside", "part"),
            )
            .select("brand", "inside", explode(_tokenize("part")).alias("piece"))
            .select(
                xxhash64("brand"), "inside", _normalize_token("piece").alias("word")
            )
            .distinct()
        )
        word_counts = occurrences.groupBy("word").agg(
            F.sum("inside").alias("inside"), count("*").alias("total")
        )
        # The suffix and fallback features score unseen words, so each distinct word contributes to them only once.
        mostly_inside = (col("inside") * 2 > col("total")).cast("long")
        word, suffix, fallback = _word_features(col("word"))
        one = lit(1).cast("long")
        counts = stack(
            lit(3),
            word,
            "inside",
            "total",
            suffix,
            mostly_inside,
            one,
            fallback,
            mostly_inside,
            one,
        )
        odds = (F.sum("inside") + 0.5) / (F.sum("total") - F.sum("inside") + 0.5)
        (
            word_counts.select(counts.alias("cue", "inside", "total"))
            .groupBy("cue")
            .agg(F.round(log(odds) * _POINTS_PER_LOG_ODDS).cast("long").alias("points"))
            .write.parquet(model_dir)
        )
        return cls.load(examples.sparkSession, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "BrandTagger":
        """Load the model from ``model_dir``."""
        return cls(spark.read.schema("cue string, points long").parquet(model_dir))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column with the brand exactly as it appears in ``item``, or null if none is found."""
        with_ids = materialize(df.withColumn("text_id", monotonically_increasing_id()))
        features = (
            with_ids.select(
                "text_id", posexplode(_tokenize("item")).alias("place", "piece")
            )
            .withColumn("word", _normalize_token("piece"))
            .select(
                "text_id",
                "place",
                posexplode(array(*_word_features(col("word")))).alias(
                    "vagueness", "cue"
                ),
            )
        )
        token_scores = (
            lookup_join(features, self.cues, "cue", "inner")
            .repartition("text_id")
            .groupBy("text_id", "place")
            .agg(min_by("points", "vagueness").alias("points"))
        )
        brand = array_join(
            F.slice(
                _tokenize("item"), col("first") + 1, col("last") - col("first") + 1
            ),
            "",
        )
        return with_ids.join(_find_best_spans(token_scores), "text_id", "left").select(
            *df.columns, regexp_replace(brand, _LEADING_SPACE, "").alias("predicted")
        )


def _find_best_spans(token_scores: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` token positions of each text's highest-scoring span, if its score is positive.

    This is the maximum subarray problem: the best span ending at a position starts right after the minimum prefix sum.
    """
    window = (
        Window.partitionBy("text_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("running") - col("points")
    return (
        token_scores.withColumn("running", F.sum("points").over(window))
        .withColumn(
            "start", F.min(struct(prefix_sum.alias("before"), "place")).over(window)
        )
        .select(
            "text_id",
            (col("start.before") - col("running")).alias("loss"),
            col("start.place").alias("first"),
            col("place").alias("last"),
        )
        .where(col("loss") < 0)
        .groupBy("text_id")
        .agg(F.min(struct("loss", "first", "last")).alias("best"))
        .select("text_id", "best.first", "best.last")
    )


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(_TOKEN_PATTERN), 0)


def _normalize_token(token_col: str) -> Column:
    return coalesce(nullif(fold(token_col), lit("")), right(token_col, lit(1)))


def _word_features(word: Column) -> tuple[Column, Column, Column]:
    """Return the word, suffix and fallback feature keys, from most to least specific."""
    suffix = right(word, lit(_SUFFIX_LENGTH))
    return (
        concat(lit("word "), word),
        concat(lit("ending "), suffix),
        lit(_FALLBACK_FEATURE),
    )
