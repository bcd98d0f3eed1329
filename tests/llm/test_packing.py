import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloft.llm import tokens, words
from starloft.llm.cutting_stock import (
    find_best_pattern,
    plan_patterns,
    solve_relaxation,
)
from starloft.llm.packing import pack_sequences
from starloft.llm.queries import TOKENIZER_FILE, packed_pieces, compute_chunk_digests
from starloft.llm.tokens import tokenize
from starloft.sources.literals import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_extra_columns,
    make_documents_with_ids,
)


def vocabulary(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(texts, filename=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(vocabulary(filename))
    tokenizer.encode_special_tokens = True
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for text in texts
    ]


def test_knapsack_matches_brute_force():
    patterns = [
        p
        for n in range(9)
        for p in combinations_with_replacement(range(1, 9), n)
        if sum(p) <= 8
    ]
    for seed in range(30):
        prices = np.random.default_rng(seed).normal(0.3, 0.5, 9)
        assert prices[list(find_best_pattern(prices))].sum() == pytest.approx(
            max(prices[list(p)].sum() for p in patterns)
        )


def test_column_generation_finds_optimum_missed_by_greedy_packing():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert sum(
        pattern_count for _, pattern_count in solve_relaxation(demand)
    ) == pytest.approx(900)
    assert plan_patterns(demand) == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


@pytest.mark.parametrize("most", [1, 2, 50, 10**10])
def test_plan_meets_demand_exactly(most):
    demand = np.append(0, np.random.default_rng(most).integers(0, most, 32))
    plan, allocated = plan_patterns(demand), Counter()
    for pattern, pattern_count in plan.items():
        assert sum(pattern) <= 32
        allocated.update(
            {size: pattern_count * count for size, count in Counter(pattern).items()}
        )
    assert allocated == Counter(dict(enumerate(demand)))
    assert (
        plan.total()
        <= sum(pattern_count for _, pattern_count in solve_relaxation(demand)) + 3
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_whole_text_encoding(spark, name):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "\x85",
        "it",
        "'s",
        "'",
        "É",
        "12",
        "📦",
        "!",
        "<|endoftext|>",
    ]
    fragments += ["r", "e", "l", "я", "×", "@", "[", "\x1c", "\u3000"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=size % 25)) for size in range(1500)],
    ]
    actual = (
        tokenize(make_documents(spark, texts), vocabulary(name), end_id=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in actual] == [
        ids.tobytes() for ids in reference_token_ids(texts, name)
    ]


def test_token_ids_are_correct_when_word_cache_overflows(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(words, "BATCH_BYTES", 2000)
    texts = [generate_text(seed % 20, 100, "fi") for seed in range(60)]
    actual = (
        tokenize(make_documents(spark, texts), vocabulary(TOKENIZER_FILE), end_id=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in actual] == [
        ids.tobytes() for ids in reference_token_ids(texts)
    ]


def test_chunks_of_edge_case_rows_cover_each_token_once_and_pack_contiguously(
    skewed_spark,
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *[generate_text(seed, 9 * seed) for seed in range(60)],
        *[generate_text(1, 300)] * 40,
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[-1])]
    chunks = compute_chunk_digests(
        with_extra_columns(
            make_documents_with_ids(skewed_spark, rows), "ids", "start", "offset"
        )
    ).collect()
    ids_by_doc = dict(
        zip(
            [doc_id for doc_id, _ in rows],
            reference_token_ids(text for _, text in rows),
            strict=True,
        )
    )
    coverage = {
        doc_id: np.zeros(len(token_ids)) for doc_id, token_ids in ids_by_doc.items()
    }
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        token_ids = ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert (chunk.length, chunk.ids_crc32, chunk.doc_tokens) == (
            len(token_ids),
            zlib.crc32(token_ids),
            len(ids_by_doc[chunk.doc_id]),
        )
        coverage[chunk.doc_id][chunk.start : chunk.start + chunk.length] += 1
        sequences[chunk.sequence_id].append(chunk)
    assert all(
        (counts == (2 if doc_id == 20 else 1)).all()
        for doc_id, counts in coverage.items()
    )
    for sequence_chunks in sequences.values():
        *offsets, size = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [chunk.offset for chunk in sequence_chunks] == offsets and size <= 2048
    assert sorted(sequences) == list(range(len(sequences)))


def test_splits_documents_to_fill_sequences_and_round_trips_token_ids(spark):
    ids_by_doc = {
        doc_id: np.arange(40 * doc_id, 40 * doc_id + 40, dtype="<u4").tobytes()
        for doc_id in range(80)
    }
    sequences = pack_sequences(
        create_literal_df(spark, ids_by_doc.items(), "doc_id long, ids binary"),
        capacity=64,
    ).collect()
    assert len(sequences) == 50
    chunks = [
        (p.doc_id, p.start, s.ids[4 * p.offset : 4 * (p.offset + p.length)])
        for s in sequences
        for p in s.pieces
    ]
    assert b"".join(ids for _, _, ids in sorted(chunks)) == b"".join(
        ids_by_doc.values()
    )


def test_empty_corpus_returns_no_chunks(spark):
    assert compute_chunk_digests(make_documents(spark, [])).isEmpty()


def test_sample_corpus_padding_is_under_one_percent(spark, sample_dirs):
    chunks_df = packed_pieces(spark, str(sample_dirs / "sf0.01"))
    assert (
        chunks_df.selectExpr(
            "sum(length) / count(DISTINCT sequence_id) / 2048"
        ).first()[0]
        > 0.99
    )
