"""Score texts with prediction by partial matching (PPM; Cleary and Witten, 1984) and a word-unigram baseline.

The model is a trie of byte contexts with next-symbol counts. A symbol is predicted from the longest context in which
it was observed. Each longer context emits an escape, whose count is the number of distinct symbols in that context
(Moffat's method C), and its symbols are excluded from the shorter contexts.

The trie is a distributed table with one row per context and symbol, and is never pruned or collected. Joins compute
the code length of every distinct n-gram in the corpus, and a text's code length is the sum over its n-grams.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    log10,
    log2,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from gondola.llm.arrays import Lists, sliding_uint64, token_hashes, utf8_buffers
from gondola.llm.frames import save, split_join
from gondola.llm.keyed_sums import MAX_BROADCAST_KEYS, KeyLookup, count_keys, sum_values

# Symbols are bytes. 0xFF never occurs in UTF-8, so it serves as both the end-of-text marker and the context padding.
_BORDER, _ALPHABET, _SYMBOL_BITS = b"\xff", 256, 8
_MAX_ORDER = 6
_PSEUDO_COUNT = 0.5


def score_texts(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = 4,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on rows where ``is_training`` is true, using contexts of up to ``order`` bytes, and score every row.

    The result has ``doc_id``, ``held_out``, ``score`` (the text's log10 probability) and ``bits_per_symbol``. The
    baseline uses ASCII-lowercased words plus an end-of-text token. It adds ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (total training tokens) and ``base_score`` (log10 probability with add-half smoothing).

    A null or empty text consists of only the end marker. Training rows are not deduplicated. With no training rows,
    all symbols are equally likely. At most ``broadcast_keys`` words and ``broadcast_keys`` n-grams are broadcast.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 1 and {_MAX_ORDER}.")
    rows = docs.select(
        "doc_id", (~coalesce(is_training, lit(False))).alias("held_out"), "text"
    )
    extract_ngrams = partial(_pack_ngrams, order=order)
    tokens, ngrams = count_keys(rows, ~col("held_out"), (_hash_tokens, extract_ngrams))

    train_tokens, vocab_size = tokens.agg(
        zeroifnull(F.sum("count")), count_if(col("count") > 0)
    ).first()
    unigram_log_prob = log10(
        (col("count") + _PSEUDO_COUNT)
        / (train_tokens + _PSEUDO_COUNT * (vocab_size + 1))
    )
    lookups = {
        "words": KeyLookup(_hash_tokens, tokens.withColumn("value", unigram_log_prob)),
        "bytes": KeyLookup(
            extract_ngrams, save(_add_log_probabilities(ngrams, order), "code-lengths")
        ),
    }
    return sum_values(rows, lookups, broadcast_keys).select(
        "doc_id",
        "held_out",
        col("words.n_keys").alias("n_tokens"),
        "words.n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("words.total").alias("base_score"),
        col("bytes.total").alias("score"),
        (-col("bytes.total") * log2(lit(10)) / col("bytes.n_keys")).alias(
            "bits_per_symbol"
        ),
    )


def _hash_tokens(texts: pa.Array) -> Lists:
    """Return each text's word hashes, followed by zero as the end-of-text token."""
    hashes, offsets = token_hashes(texts)
    return Lists(
        np.insert((hashes >> np.uint64(2)).view(np.int64), offsets[1:], 0),
        offsets + np.arange(len(offsets)),
    )


def _pack_ngrams(texts: pa.Array, order: int) -> Lists:
    """Pack each symbol and the ``order`` preceding symbols into one integer, with the latest in the lowest byte."""
    data, offsets = utf8_buffers(texts)
    parts = [
        b"",
        *(data[start:stop] for start, stop in pairwise(offsets.tolist())),
        b"",
    ]
    windows = sliding_uint64((_BORDER * order).join(parts)).view(">u8")
    starts = (offsets + order * np.arange(len(offsets))).tolist()
    ngrams = np.concatenate(
        [windows[start : stop - order + 1] for start, stop in pairwise(starts)],
        dtype=np.uint64,
    )
    ngrams >>= np.uint64(64 - _SYMBOL_BITS * (order + 1))
    return Lists(ngrams.view(np.int64), offsets + np.arange(len(offsets)))


def _trie_node(ngram: Column, depth: Column) -> Column:
    """Return the trie node id for a symbol and its last ``depth`` context symbols. A leading 1 bit marks the length."""
    marker = call_function("shiftleft", lit(1).cast("long"), (depth + 1) * _SYMBOL_BITS)
    return ngram.bitwiseAND(marker - 1) + marker


def _node_context(node: Column) -> Column:
    return shiftright(node, _SYMBOL_BITS)


def _build_trie(ngrams: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their ``hits``, and the contexts with their ``total``, ``symbols`` and ``excluded`` counts.

    ``excluded`` is the total count of a context's symbols in the next shorter context.
    """
    ngram_depths = ngrams.where(col("count") > 0).withColumn(
        "depth", explode(sequence(lit(0), lit(order)))
    )
    by_node = ngram_depths.groupBy(
        _trie_node(col("key"), col("depth")).alias("node"), "depth"
    )
    nodes = save(by_node.agg(F.sum("count").alias("hits")), "trie")
    backoff_nodes = nodes.select(
        col("node").alias("shorter"), col("hits").alias("shorter_hits")
    )
    contexts = (
        nodes.withColumn("shorter", _trie_node(col("node"), col("depth") - 1))
        .join(backoff_nodes, "shorter", "left")
        .groupBy(_node_context(col("node")).alias("context"))
        .agg(
            F.sum("hits").alias("total"),
            count("*").alias("symbols"),
            F.sum("shorter_hits").alias("excluded"),
        )
    )
    return nodes.drop("depth"), contexts


def _add_log_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Add a ``value`` column with the log10 probability of each n-gram's last symbol.

    Every n-gram is evaluated in its full context. Only those unseen in training back off to shorter contexts, and
    finally to depth -1, which is a uniform distribution over the remaining symbols.
    """
    nodes, contexts = _build_trie(ngrams, order)
    min_depth = when(col("count") > 0, order).otherwise(-1)
    backoff_steps = (
        ngrams.withColumn("depth", explode(sequence(min_depth, lit(order))))
        .withColumn("node", _trie_node(col("key"), col("depth")))
        .withColumn("context", _node_context(col("node")))
        .join(nodes, "node", "left")
        .transform(split_join, contexts, "context", "left")
        .fillna(0, ["hits", "total", "symbols", "excluded"])
    )

    def from_longer_context(name: str) -> Column:
        return lag(name, default=0).over(
            Window.partitionBy("key").orderBy(desc("depth"))
        )

    escape_count = col("symbols") - from_longer_context("symbols")
    denominator = col("total") - from_longer_context("excluded") + escape_count
    probability = (
        when(from_longer_context("hits") > 0, 1.0)
        .when(col("depth") < 0, 1 / (_ALPHABET - from_longer_context("symbols")))
        .when(col("hits") > 0, col("hits") / denominator)
        .when(escape_count > 0, escape_count / denominator)
        .otherwise(1.0)
    )
    step_log_probs = backoff_steps.withColumn("value", log10(probability))
    return step_log_probs.groupBy("key", "count", "frequency").agg(
        F.sum("value").alias("value")
    )
