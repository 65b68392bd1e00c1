"""Byte-pair encoding and decoding of a corpus with a compiled tokenization automaton.

The tokenizer is defined by a ``tokenizers`` JSON file. The library handles normalization and pre-tokenization as
configured there; the automaton applies all merges. Its size depends only on the vocabulary, so it is broadcast.
"""

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from gondola.llm.arrays import Lists, broadcast_with_code, split_batches, utf8_buffers
from gondola.llm.bpe_automaton import TokenAutomaton
from gondola.llm.frames import temp_column_name

# Yields tuples of (input batch slice, *new columns).
_BatchFn = Callable[["Codec", Iterator[pa.RecordBatch]], Iterator[tuple]]

_BATCH_BYTES = 1 << 20
_DECODED_ROWS = 256
_REMEMBERED, _LONGEST_REMEMBERED = 1 << 19, 32
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
    "unk_token",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class _BoundedCache(dict):
    """Memoizes a function for short strings. Evicts the newest entry when full, as frequent keys tend to come first."""

    def __init__(self, function: Callable[[str], bytes]) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, text: str) -> bytes:
        result = self._function(text)
        if len(text) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED:
                self.popitem()
            self[text] = result
        return result


class Codec:
    """Encodes and decodes Arrow columns as the tokenizer at ``path`` does, without truncation, padding or templates."""

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = [model.get(name) for name in _UNSUPPORTED_MODEL_OPTIONS]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        ]
        if (
            model["type"] != "BPE"
            or tokenizer.pre_tokenizer is None
            or any(unsupported_options)
        ):
            raise ValueError(
                f"{path} is not a plain byte-pair tokenizer with a pre-tokenizer."
            )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._automaton = TokenAutomaton(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        self._labels = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.string()
        )
        self._ignores_spaces = self._words(" a \t\n\v\f\r b ") == self._words(
            "a"
        ) + self._words("b")
        self._word_ids, self._chunk_ids = _BoundedCache(
            self._encode_word
        ), _BoundedCache(self._encode_chunk)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. If the tokenizer ignores whitespace, each distinct chunk is encoded once."""
        texts = texts.fill_null("")
        if self._ignores_spaces:
            split = pc.ascii_split_whitespace(texts)
            chunks = split.values
            row_offsets = split.offsets.to_numpy()
        else:
            chunks = texts
            row_offsets = np.arange(len(texts) + 1)
        dict_encoded = chunks.dictionary_encode()
        packed = list(
            map(
                self._chunk_ids.__getitem__,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        ids, offsets = utf8_buffers(
            pa.array(packed, pa.large_binary()).take(dict_encoded.indices)
        )
        return Lists(np.frombuffer(ids, np.int32), offsets[row_offsets] // 4).to_arrow()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each row's ids to text, joining tokens with the tokenizer's decoder, or spaces if it has none."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._labels) - 1
        tokens = self._labels.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        if tokens.null_count:
            offsets = (
                Lists(flat_ids, offsets)
                .where(tokens.is_valid().to_numpy(zero_copy_only=False))
                .offsets
            )
        rows = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens.drop_null())
        if self._decoder is None:
            return pc.binary_join(rows, " ")
        return pa.array(map(self._decoder.decode, rows.to_pylist()), pa.string())

    def _words(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _encode_word(self, word: str) -> bytes:
        return array("i", self._automaton.encode(word)).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        packed = []
        for i, part in enumerate(self._added_pattern.split(chunk)):
            if i % 2:
                packed.append(array("i", [self._added[part]]).tobytes())
            else:
                packed.extend(map(self._word_ids.__getitem__, self._words(part)))
        return b"".join(packed)


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add a ``token_ids`` column, empty for null or empty text. Special tokens in the text map to their ids."""

    def encode_batches(
        codec: Codec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        return (
            (batch, codec.encode(batch["text"]))
            for batch in split_batches(batches, _BATCH_BYTES)
        )

    return _with_codec_columns(docs, codec, encode_batches, "token_ids array<int>")


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column. Null arrays, null ids and unknown ids produce no text."""

    def decode_batches(
        codec: Codec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        sub_batches = (
            batch.slice(i, _DECODED_ROWS)
            for batch in batches
            for i in range(0, len(batch), _DECODED_ROWS)
        )
        return (
            (sub_batch, codec.decode(sub_batch["token_ids"]))
            for sub_batch in sub_batches
        )

    return _with_codec_columns(df, codec, decode_batches, "decoded_text string")


def round_trip(docs: DataFrame, codec: Codec, *, keep_ids: bool = True) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, SHA-256 digests of the ids and decoded text, and optionally ``token_ids``.

    The ids are hashed as little-endian 32-bit integers. The digests make it cheap to compare two tokenizations.
    """

    def hash_rows(data: bytes, offsets: np.ndarray) -> pa.Array:
        rows = (data[start:stop] for start, stop in pairwise(offsets.tolist()))
        return pa.array((hashlib.sha256(row).hexdigest() for row in rows), pa.string())

    def round_trip_batches(
        codec: Codec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        for batch in split_batches(batches, _BATCH_BYTES):
            ids = codec.encode(batch["text"])
            id_digests = hash_rows(
                ids.values.to_numpy().astype("<u4").tobytes(),
                4 * ids.offsets.to_numpy().astype(np.int64),
            )
            results = (
                ids.value_lengths().cast(pa.int64()),
                id_digests,
                hash_rows(*utf8_buffers(codec.decode(ids))),
            )
            yield (batch, *results, ids) if keep_ids else (batch, *results)

    ddl = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _with_codec_columns(
        docs,
        codec,
        round_trip_batches,
        f"{ddl}, token_ids array<int>" if keep_ids else ddl,
        "text",
    )


def _with_codec_columns(
    df: DataFrame, codec: Codec, batch_fn: _BatchFn, ddl: str, *drop_cols: str
) -> DataFrame:
    broadcast_codec = broadcast_with_code(df.sparkSession, codec)
    added_schema = StructType.fromDDL(ddl)
    retained_schema = df.drop(*added_schema.names, *drop_cols).schema
    schema = StructType([*retained_schema, *added_schema])
    indices = list(map(df.columns.index, retained_schema.names))

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, *results in batch_fn(broadcast_codec.value, batches):
            yield pa.record_batch(
                [*batch.select(indices).columns, *results], names=schema.names
            )

    # mapInArrow cannot read a column whose name needs quoting.
    safe_names = (
        name if name.isidentifier() else temp_column_name() for name in df.columns
    )
    return df.toDF(*safe_names).mapInArrow(append_columns, schema)
