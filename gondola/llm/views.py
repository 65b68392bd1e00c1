"""Two separate feature views of a document: text content and page metadata."""

import string

import numpy as np
import pyarrow as pa

from gondola.llm.arrays import (
    Lists,
    distinct,
    sliding_uint64,
    is_run_start,
    mix64,
    token_hashes,
    utf8_buffers,
)

_SPACE, _LETTER, _DIGIT, _SYMBOL = range(4)
# Terms are runs of letters, of digits or of punctuation. Non-ASCII bytes count as letters.
_CHARS_BY_CLASS = {
    _SPACE: string.whitespace,
    _DIGIT: string.digits,
    _SYMBOL: string.punctuation,
}
_CLASS_BY_CHAR = {
    char: char_class for char_class, chars in _CHARS_BY_CLASS.items() for char in chars
}
_TERM_CLASSES = bytes(_CLASS_BY_CHAR.get(chr(byte), _LETTER) for byte in range(256))
_MEASURED_BYTES = "\n", " ", string.ascii_uppercase, string.digits, string.punctuation
# Inflected forms of a word share a prefix, so prefix features generalize to unseen forms.
_STEM_BYTES = (3, 5, 7)

_NUM_BINS = 16
_CATEGORY_BITS = 64
_METADATA_BITS = _CATEGORY_BITS + _NUM_BINS * (len(_MEASURED_BYTES) + 2)
METADATA_BYTES = -(-_METADATA_BITS // 8)


def terms(texts: pa.Array) -> Lists:
    """Tokenize each text and return its term hashes."""
    hashes, offsets = token_hashes(texts, _TERM_CLASSES)
    return Lists(hashes.view(np.int64), offsets)


def describe(texts: pa.Array, categories: pa.ListArray) -> tuple[Lists, np.ndarray]:
    """Extract the content and metadata features of each document.

    The content view is the set of terms and their stems, as 32-bit hashes. The metadata view is a packed bit vector
    with no term features: it encodes the hashed ``categories``, such as source and language, and page size and layout.
    """
    term_hashes = terms(texts)
    hash_lists = term_hashes, *_hash_stems(texts)
    pairs = distinct(
        np.concatenate(
            [
                hashes.owners() << 32 | hashes.values & 0xFFFFFFFF
                for hashes in hash_lists
            ]
        )
    )
    content = Lists(
        pairs.astype(np.uint32), pairs.searchsorted(np.arange(len(texts) + 1) << 32)
    )

    bins = _bin_layout_features(texts, term_hashes)
    category_buckets = (
        categories.flatten().to_numpy().reshape(len(texts), -1) % _CATEGORY_BITS
    )
    metadata = np.zeros((len(texts), _METADATA_BITS), bool)
    bit_indices = np.hstack(
        (category_buckets, _CATEGORY_BITS + _NUM_BINS * np.arange(bins.shape[1]) + bins)
    )
    np.put_along_axis(metadata, bit_indices, True, axis=1)
    return content, np.packbits(metadata, axis=1)


def _hash_stems(texts: pa.Array) -> list[Lists]:
    """Hash term prefixes for each stem length, skipping terms shorter than that length."""
    data, offsets = utf8_buffers(texts)
    char_classes = np.frombuffer(data.translate(_TERM_CLASSES) + b"\0", np.uint8)
    is_boundary = is_run_start(char_classes)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    lengths = np.diff(bounds) * (char_classes[bounds[:-1]] != _SPACE)
    chunks, stems = sliding_uint64(data.lower()), []
    for size in _STEM_BYTES:
        starts = bounds[:-1][lengths >= size]
        hashes = mix64(chunks[starts] << np.uint64(64 - 8 * size) | np.uint64(size))
        stems.append(Lists(hashes.view(np.int64), starts.searchsorted(offsets)))
    return stems


def _bin_layout_features(texts: pa.Array, term_hashes: Lists) -> np.ndarray:
    """Bin each text's length, character class ratios and ratio of consecutively repeated terms."""
    data, offsets = utf8_buffers(texts)
    lengths = np.diff(offsets)
    ratios = []
    for chars in _MEASURED_BYTES:
        in_class = np.frombuffer(
            data.translate(bytes(chr(byte) in chars for byte in range(256))), bool
        )
        ratios.append(
            np.diff(np.flatnonzero(in_class).searchsorted(offsets))
            / np.maximum(lengths, 1)
        )
    is_repeat = np.concatenate(
        ([False], term_hashes.values[1:] == term_hashes.values[:-1], [False])
    )
    is_repeat[term_hashes.offsets] = False
    ratios.append(
        Lists(is_repeat, term_hashes.offsets).sums()
        / np.maximum(term_hashes.sizes(), 1)
    )
    features = np.column_stack((np.log2(lengths + 1), *(_NUM_BINS * np.sqrt(ratios))))
    return np.minimum(features, _NUM_BINS - 1).astype(np.int64)
