"""Tests for tokenization, cached token counts and packing against the reference tokenizers."""

import json
import os
import random
import struct
import zlib
from collections.abc import Callable
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows, get_sample_data_dir
from tickerloom.llm import queries
from tickerloom.llm.documents import read_table
from tickerloom.llm.packing import first_fit_decreasing, pack_documents, unpack_chunks
from tickerloom.llm.token_counts import count_tokens
from tickerloom.llm.tokenizer import SharedTokenizer
from tickerloom.sources.files import Location

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

# Text fragments that could affect tokenization across word boundaries.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'",
    "A",
    "Σ",
    "1",
    "!",
    "=",
    "the",
]
EDGE_CASE_FRAGMENTS += ["é", "<|endoftext|>", "<|ENDOFTEXT|>"]
EDGE_CASE_FRAGMENTS += [*map(chr, (0x301, 0x338, 0x180E, 0x2000, 0x200B, 0x3000))]


def load_reference_encoder(file: str) -> Callable[[str | None], list[int]]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: processor.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("file", [BYTE_BPE, WORD_BPE, PIECE_BPE])
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, file):
    monkeypatch.setattr("tickerloom.llm.tokenizer._MAX_MEMO_BYTES", 10_000)
    tokenizer = SharedTokenizer.load(spark, file)
    encode = load_reference_encoder(file)

    def assert_matches_reference(texts: list[str]) -> None:
        actual = tokenizer.encode([text.encode() for text in texts])
        assert actual == [pack_token_ids(encode(text)) for text in texts]

    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    assert_matches_reference(
        [f"a{first}{second} \nb" for first in whitespace for second in whitespace]
    )
    assert_matches_reference(
        [
            "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=8))
            for seed in range(5000)
        ]
    )
    given(st.lists(st.text(), max_size=3))(assert_matches_reference)()


def test_prefix_space_tokenizer_encodes_texts_without_splitting(spark, tmp_path):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTE_BPE).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    text = "one\ntwo\nthree"
    path.write_text(json.dumps(config))
    actual = SharedTokenizer.load(spark, str(path)).encode([text.encode()])
    assert actual == [pack_token_ids(load_reference_encoder(str(path))(text))]


def test_counts_match_reference_and_only_distinct_misses_are_cached(
    spark, as_if_large, tmp_path
):
    cache = Location(spark, str(tmp_path / "cache"))

    def check_counts_and_get_cache_size(file: str, rows: list[tuple]) -> int:
        encode = load_reference_encoder(file)
        counts_df = count_tokens(
            create_documents_df(spark, rows), SharedTokenizer.load(spark, file), cache
        )
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text)))
            for doc_id, text in rows
        ]
        assert sorted(collect_rows(counts_df), key=repr) == sorted(expected, key=repr)
        return spark.read.parquet(cache.uri).count()

    initial_rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, "a flood of copies") for doc_id in range(30)
    ]
    n_distinct = len({text or "" for _, text in initial_rows})
    assert check_counts_and_get_cache_size(BYTE_BPE, initial_rows) == n_distinct
    assert (
        check_counts_and_get_cache_size(
            BYTE_BPE, [*initial_rows, (50, "new"), (51, "new")]
        )
        == n_distinct + 1
    )

    text_variants = [
        "Two  Words",
        "two\nwords",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "new",
    ]
    assert (
        check_counts_and_get_cache_size(WORD_BPE, list(enumerate(text_variants)))
        == n_distinct + 5
    )


def test_cache_hit_skips_encoding(spark, tmp_path, monkeypatch):
    cache = Location(spark, str(tmp_path))
    tokenizer = SharedTokenizer.load(spark, BYTE_BPE)
    count_tokens(create_documents_df(spark, [(1, "known text")]), tokenizer, cache)
    monkeypatch.setattr("tickerloom.llm.token_counts.map_text_lists", pytest.fail)
    counts_df = count_tokens(
        create_documents_df(spark, [(2, "known text")]), tokenizer, cache
    )
    assert collect_rows(counts_df) == [(2, 10, 2)]


@given(st.lists(st.integers(1, 20)))
def test_first_fit_decreasing_matches_linear_search(sizes):
    bins: list[list[int]] = []
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        candidate_bins = [
            items for items in bins if sum(sizes[i] for i in items) + sizes[index] <= 20
        ]
        if candidate_bins:
            candidate_bins[0].append(index)
        else:
            bins.append([index])
    assert first_fit_decreasing(sizes, 20) == bins


def test_packing_round_trips_and_is_independent_of_row_order_and_partitioning(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, generate_text(doc_id, doc_id % 70)) for doc_id in range(400)
    ]
    tokenizer = SharedTokenizer.load(spark, WORD_BPE)
    encode = load_reference_encoder(WORD_BPE)
    options = {"capacity": 256, "end_id": 2, "pad_id": 7, "group_bytes": 100_000}
    packed_df = pack_documents(create_documents_df(spark, rows), tokenizer, **options)

    sequences = collect_rows(packed_df)
    assert len({sequence_id >> 32 for sequence_id, *_ in sequences}) > 2
    assert len({sequence_id for sequence_id, *_ in sequences}) == len(sequences)
    assert sum(n_tokens for _, n_tokens, *_ in sequences) > 0.99 * 256 * len(sequences)
    for _, n_tokens, ids, chunks in sequences:
        end_offsets = [chunk["offset"] + chunk["length"] for chunk in chunks]
        assert [chunk["offset"] for chunk in chunks] + [n_tokens] == [0, *end_offsets]
        assert ids[4 * n_tokens :] == pack_token_ids([7] * (256 - n_tokens))

    expected = [
        (doc_id, start, len(ids), pack_token_ids(ids[start : start + 256]))
        for doc_id, ids in ((doc_id, [*encode(text), 2]) for doc_id, text in set(rows))
        for start in range(0, len(ids), 256)
    ]
    chunks = collect_rows(
        unpack_chunks(packed_df).select("doc_id", "start", "doc_tokens", "ids")
    )
    assert sorted(chunks, key=repr) == sorted(expected, key=repr)

    repacked_df = pack_documents(
        create_documents_df(spark, rows[::-1]).repartition(5), tokenizer, **options
    )
    assert sorted(collect_rows(repacked_df)) == sorted(sequences)


def test_queries_match_reference_tokenizer_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.001")
    texts = dict(
        collect_rows(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    )
    encode_byte_bpe = load_reference_encoder(BYTE_BPE)
    encode_word_bpe = load_reference_encoder(WORD_BPE)

    counts = {doc_id: len(encode_byte_bpe(text)) for doc_id, text in texts.items()}
    assert_same_rows(
        queries.token_counts(spark, data_dir),
        [
            (doc_id, len(texts[doc_id].encode()), count, count > 512)
            for doc_id, count in counts.items()
        ],
    )
    chunks = [
        (doc_id, start, ids[start : start + 4096], len(ids))
        for doc_id, ids in (
            (doc_id, [*encode_word_bpe(text), 2]) for doc_id, text in texts.items()
        )
        for start in range(0, len(ids), 4096)
    ]
    assert_same_rows(
        queries.packed_segments(spark, data_dir).drop("sequence_id", "offset"),
        [
            (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)), total)
            for doc_id, start, ids, total in chunks
        ],
    )


def test_empty_input_produces_no_rows(spark, tmp_path):
    docs_df = create_documents_df(spark, [])
    tokenizer = SharedTokenizer.load(spark, WORD_BPE)
    assert (
        count_tokens(docs_df, tokenizer, Location(spark, str(tmp_path))).collect() == []
    )
    assert unpack_chunks(pack_documents(docs_df, tokenizer, 64, 2)).collect() == []
