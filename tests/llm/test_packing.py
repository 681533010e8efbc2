"""Test that sequence packing preserves all token IDs and follows the sum-of-squares heuristic."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightlag.llm import queries
from flightlag.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from flightlag.llm.tokens import Encoder, get_default_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, book, make_corpus, prose, make_dirty_corpus

EDGE_CASE_FRAGMENTS = [
    "it's",
    "'",
    "s",
    ".",
    ",",
    " ",
    "\n",
    "É",
    "é",
    "́",
    "Σ",
    "1",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(tokenizer, encoder, texts):
    ids, counts = encoder.encode(pa.array(texts).cast(pa.binary()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


def test_piece_placement_minimises_sum_of_squares():
    rng, packer, level_counts = (
        random.Random(2),
        SumOfSquaresPacker(20, max_open=1000),
        Counter(),
    )

    def simulate_placement(level, length):
        updated_counts = level_counts - Counter([level]) + Counter([level + length])
        return Counter(
            {fill: count for fill, count in updated_counts.items() if fill < 20}
        )

    for length in rng.choices(range(1, 21), k=500):
        candidates = [0, *(level for level in level_counts if level + length <= 20)]
        best_level = min(
            candidates,
            key=lambda fill: (
                sum(n * n for n in simulate_placement(fill, length).values()),
                -fill,
            ),
        )
        assert packer.best_level(length) == best_level
        level_counts = simulate_placement(best_level, length)
        list(packer.add(Piece(0, length, 0, np.zeros(length)), fill_gaps=False))


@pytest.mark.parametrize(
    ("fill_gaps", "max_open"), [(True, 8192), (True, 5), (False, 8192)]
)
def test_sequences_contain_every_token_exactly_once(spark, fill_gaps, max_open):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randint(1, 60)) for _ in range(200)),
        prose(rng, 3000),
    ]
    docs = make_dirty_corpus(make_corpus(spark, texts), "ids", "length").coalesce(2)
    pieces_df = pack_documents(
        docs, capacity=256, fill_gaps=fill_gaps, max_open=max_open
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 256).collect()
    }
    pieces_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in pieces_df.sort("sequence_id", "offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        pieces_by_doc[piece.doc_id].append(
            (piece.start, piece.doc_tokens, ids.tolist())
        )

    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    assert sorted(pieces_by_doc) == list(range(len(texts)))
    for doc_id, doc_pieces in pieces_by_doc.items():
        expected = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            1,
        ]
        assert [token for _, _, ids in sorted(doc_pieces) for token in ids] == expected
        assert all(
            expected[start:][: len(ids)] == ids and n == len(expected)
            for start, n, ids in doc_pieces
        )
        assert fill_gaps or len(doc_pieces) == -(-len(expected) // 256)
    for sequence_id, count in sequence_lengths.items():
        assert len(sequences[sequence_id].ids) == 4 * (
            count if count.bit_count() == 1 else 256
        )
    if fill_gaps and max_open > 5:
        assert sum(count < 256 for count in sequence_lengths.values()) <= 2


def test_query_checksums_every_piece_including_long_documents(spark, tmp_path):
    texts = [book(), "ka lo", None]
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    pieces = queries.packed_pieces(spark, str(tmp_path)).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids))
    for piece in pieces:
        expected_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)


def test_empty_corpus_produces_no_pieces(spark):
    assert pack_documents(make_corpus(spark, [])).isEmpty()
