import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystar.llm import queries, tokenizing
from tallystar.llm.packing import (
    split_into_powers_of_two,
    pack,
    resolve_tokenizer_path,
    write_buckets,
)
from tests.llm.support import (
    documents,
    get_executed_plan,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

TEXTS = [
    (1, "It's 12 o'clock.\tÉTÉ  e\u0301 \u0301x\u00a0ΟΔΟΣ a\x1cb <|endoftext|> 語🙂\n"),
    (2, None),
    (3, ""),
    (4, " \n "),
    (5, random_text(1, 60_000)),
    (6, "a " * 4095),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def word_encoder():
    return tokenizing.create_encoder(
        Path(resolve_tokenizer_path(queries.VOCABULARY)).read_text()
    )


def test_splits_token_counts_into_powers_of_two():
    doc_indices, lengths = split_into_powers_of_two(np.array([1, 8, 23]), 8)
    assert doc_indices.tolist() == [0, 1, 2, 2, 2, 2, 2]
    assert lengths.tolist() == [1, 8, 8, 8, 4, 2, 1]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_reconstruct_each_document(spark, vocabulary):
    path = resolve_tokenizer_path(vocabulary)
    docs_df = with_conflicting_columns(documents(spark, TEXTS), "length", "part", "ids")
    rows = records(pack(docs_df, path, end_id=2).orderBy("start"))
    for doc_id, text in TEXTS:
        expected = [
            *Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        token_ids = []
        for row in (row for row in rows if row["doc_id"] == doc_id):
            assert (row["start"], row["doc_tokens"]) == (len(token_ids), len(expected))
            assert len(row["ids"]) == 4 * row["length"]
            token_ids += np.frombuffer(row["ids"], "<u4").tolist()
        assert token_ids == expected
    sequences = sorted((row["sequence_id"], row["length"]) for row in rows)
    assert sequences == list(
        enumerate(sorted((row["length"] for row in rows), reverse=True))
    )
    assert {row["length"] for row in rows} <= {1 << power for power in range(13)}


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'sA\u0301")),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    batch = pa.array(texts, pa.string())
    expected = tokenizing.TextEncoder.encode(word_encoder, batch)
    assert [part.tolist() for part in word_encoder.encode(batch)] == [
        p.tolist() for p in expected
    ]


def test_word_cache_size_is_bounded(word_encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 10)
    for seed in range(5):
        batch = pa.array([random_text(seed, 30)])
        expected_ids, _ = tokenizing.TextEncoder.encode(word_encoder, batch)
        assert word_encoder.encode(batch)[0].tolist() == expected_ids.tolist()
        assert len(word_encoder.words) <= 40


def test_packs_duplicate_rows_separately_and_handles_empty_input(spark):
    packed_df = queries.pack_training_sequences(documents(spark, [(1, "a"), (1, "a")]))
    assert collect_sorted_tuples(packed_df, "sequence_id", "doc_id", "length") == [
        (0, 1, 2),
        (1, 1, 2),
    ]
    assert records(queries.pack_training_sequences(documents(spark, []))) == []


def test_sequence_ids_are_consistent_above_broadcast_threshold(spark, like_a_cluster):
    docs_df = documents(spark, [(n, "a " * n) for n in range(40)], partitions=7)
    packed_df = queries.pack_training_sequences(docs_df)
    sequences = collect_sorted_tuples(packed_df, "sequence_id", "length")
    lengths = [1 << power for n in range(1, 41) for power in range(6) if n >> power & 1]
    assert sequences == list(enumerate(sorted(lengths, reverse=True)))
    assert "Broadcast" not in get_executed_plan(packed_df)


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack(
            documents(spark, []),
            resolve_tokenizer_path(queries.VOCABULARY),
            2,
            max_length=1000,
        )


def test_write_buckets_partitions_by_length(spark, tmp_path):
    write_buckets(
        queries.pack_training_sequences(documents(spark, [(1, "a b c d")])),
        f"{tmp_path}/out",
    )
    assert sorted(path.name for path in tmp_path.glob("out/length=*")) == [
        "length=1",
        "length=4",
    ]


def test_query_covers_every_token_exactly_once(spark, data_root, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY))
    token_counts = Counter()
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in read_sample_rows(data_root, "documents", "doc_id", "text")
    }
    for row in records(queries.packed_sequences(spark, sample_dir).orderBy("start")):
        assert (row["start"], row["offset"]) == (token_counts[row["doc_id"]], 0)
        assert row["ids_crc32"] == zlib.crc32(
            tokens_by_doc[row["doc_id"]][row["start"] :][: row["length"]]
        )
        token_counts[row["doc_id"]] += row["length"]
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
