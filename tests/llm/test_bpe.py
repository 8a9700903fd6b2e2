import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gapscope.llm import bpe
from gapscope.llm.pair_merging import PairMerger
from gapscope.llm.pretokenize import Pretokenizer
from gapscope.llm.tables import read_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, table

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "''  \n\t \x1cstrevmldSé漢7½.😀"
PRETOKENIZER = Pretokenizer()


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary()


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1, max_size=5))
def test_pretokenizer_offsets_match_reference_regex(texts):
    pieces = [
        piece.encode()
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    expected_offsets = np.cumsum([0, *map(len, pieces)])[:-1]
    assert (
        PRETOKENIZER.piece_starts(pa.array(texts)).tolist() == expected_offsets.tolist()
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(1)
    unicode_sample = "".join(
        chr(n) for n in range(0, 0x32000, 7) if not 0xD800 <= n < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "we'll <|endoftext|> it's",
        unicode_sample,
        "word " * 300_000,
        " " * 999 + "a",
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(80))) for _ in range(300)
    ]
    texts += ["".join(rng.choices("aehnrst", k=length)) for length in range(1, 80)]
    encoded_df = bpe.encode(table(spark, enumerate(texts)), ranks)
    rows = bpe.decode(encoded_df, ranks).toArrow().to_pylist()

    reference_encoder = make_reference_encoder(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == reference_encoder.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
        expected_offsets = np.cumsum([0, *map(token_lengths.get, row["token_ids"])])[
            :-1
        ]
        assert row["token_offsets"] == expected_offsets.tolist()


def test_cache_eviction_does_not_change_token_ids(ranks):
    merger = PairMerger(ranks, cache_bytes=200)
    reference_encoder = make_reference_encoder(ranks)
    for pieces in (["aaaaaaa", " thethe"], [" thethe", "xyzzyq"], ["aaaaaaa"]):
        packed = merger.packed_ids([piece.encode() for piece in pieces])
        actual_ids = [np.frombuffer(ids, np.int32).tolist() for ids in packed]
        assert actual_ids == [
            reference_encoder.encode_ordinary(piece) for piece in pieces
        ]


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_null_list(
    spark, ranks
):
    token_id_lists = [None, [], [ranks[b"a"]], [ranks[b"a"], None], [-1], [10**6]]
    df = table(spark, enumerate(token_id_lists), "n int, token_ids array<int>")
    decoded = [row.decoded for row in bpe.decode(df, ranks).orderBy("n").collect()]
    assert decoded == [b"", b"", b"a", None, None, None]


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(table(spark, []), {b"a": 0})
