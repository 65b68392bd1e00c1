import hashlib
import itertools
import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gondola.llm import queries
from gondola.llm.bpe import Codec, decode, encode
from gondola.llm.bpe_automaton import TokenAutomaton
from tests.llm.corpus import (
    passthrough_columns_unchanged,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import make_dataframe, sort_rows, rows_of, read_snapshot_rows

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "</w>",
    "'s",
    "'LL",
    "ΟΔΟΣ",
    "İ",
    "é",
    "́",
    "\x85",
    "\x1c",
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def pair(request):
    """Return a codec and a reference Hugging Face tokenizer loaded from the same file."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Codec(path), Tokenizer.from_file(path)


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def reference_merge(word, merges):
    """Tokenize a word by applying each BPE merge in order, from left to right."""
    tokens = list(word)
    for merge in merges:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == merge:
                tokens[i : i + 2] = ["".join(merge)]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b"]
    merges = []
    while len(merges) < 9:
        merge = tuple(
            rng.choice(vocabulary[: rng.randint(2, len(vocabulary))]) for _ in range(2)
        )
        if "".join(merge) not in vocabulary:
            merges.append(merge)
            vocabulary.append("".join(merge))
    automaton = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(vocabulary)}, merges
    )
    for word in map("".join, itertools.product("ab", repeat=9)):
        assert [
            vocabulary[token_id] for token_id in automaton.encode(word)
        ] == reference_merge(word, merges)
    for path in itertools.product(
        [token for token in vocabulary if reference_merge(token, merges) == [token]],
        repeat=3,
    ):
        assert automaton.accepts(list(map(vocabulary.index, path))) == (
            reference_merge("".join(path), merges) == list(path)
        )


def test_rejects_out_of_order_merges_and_unencodable_words():
    vocabulary = {"a": 0, "aa": 1, "aaa": 2}
    with pytest.raises(ValueError, match="before any merge uses it"):
        TokenAutomaton(vocabulary, [("aa", "a"), ("a", "a")])
    with pytest.raises(ValueError, match="cannot spell"):
        TokenAutomaton(vocabulary, [("a", "a"), ("aa", "a")]).encode("aab")


@given(
    st.lists(
        st.lists(
            st.text(max_size=6) | st.sampled_from([*TEXT_FRAGMENTS, *" \n!a"])
        ).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, database=None, derandomize=True)
def test_round_trip_matches_reference_tokenizer(pair, texts):
    codec, tokenizer = pair
    ids = codec.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        reference_round_trip(tokenizer, t) for t in texts
    ]


def test_round_trip_handles_edge_case_rows_and_long_texts(spark, pair):
    codec, tokenizer = pair
    long_text = generate_text(random.Random(1), 40_000)
    rows = with_edge_case_rows(
        [
            *TEXT_FRAGMENTS,
            long_text,
            long_text[:20_000].replace(" ", ""),
            "!" * 10_001,
            "a" * 10_001,
        ]
    )
    result = decode(encode(documents(spark, rows, "token_ids"), codec), codec)
    expected = [
        (doc_id, *reference_round_trip(tokenizer, text), True)
        for doc_id, text, _ in rows
    ]
    assert rows_of(
        result.select(
            "doc_id", "token_ids", "decoded_text", passthrough_columns_unchanged()
        )
    ) == sort_rows(expected)
    assert rows_of(encode(documents(spark, []), codec)) == []


def test_decode_skips_null_and_unknown_ids(spark, pair):
    codec, tokenizer = pair
    df = make_dataframe(
        spark,
        [(1, None), (2, [None, 70, -5, 10**6, 71])],
        "doc_id long, token_ids array<int>",
    )
    assert rows_of(decode(df, codec).select("doc_id", "decoded_text")) == [
        (1, ""),
        (2, tokenizer.decode([70, 71])),
    ]


def test_token_digests_match_reference_on_sample(spark, sample):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc in read_snapshot_rows(sample, "documents"):
        ids, decoded = reference_round_trip(tokenizer, doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert rows_of(queries.token_digests(spark, sample)) == sort_rows(expected)
