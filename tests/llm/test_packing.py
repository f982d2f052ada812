"""Tests for sequence packing with a target source mixture."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from forgelens.llm.packing import (
    TOKENIZER_FILE,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from forgelens.llm.round_robin import DeficitRoundRobin
from forgelens.llm.tokenizing import BatchEncoder
from tests.builders import values
from tests.llm.texts import to_sorted_tuples, documents, generate_text

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"
EDGE_CASE_STRINGS = [
    *" \n\t\xa0\u2003\x1c\x85\0\xad\ue000aZéЖ語×.'7🚀",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
]
EDGE_CASE_STRINGS += ["<|endoftext|>"]


def reference_encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def load(filename):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer, BatchEncoder(tokenizer_json)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    return load(request.param)


@settings(deadline=None, max_examples=300)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    token_ids, end_offsets = encoder.encode(pa.array(["sliced off ", *texts])[1:])
    actual = [list(part) for part in np.split(token_ids, end_offsets[:-1])]
    assert actual == [reference_encode(tokenizer, text) for text in texts]


def test_encoding_matches_tokenizer_for_vocabulary_and_low_code_points():
    tokenizer, encoder = load(TOKENIZER_FILE)
    tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    texts = tokens + [
        left + right.strip() for left, right in zip(tokens, reversed(tokens))
    ]
    texts += [
        f"a{chr(code_point)}b {chr(code_point)}1 .{chr(code_point)}{chr(code_point)} "
        for code_point in range(0x800)
    ]
    token_ids, _ = encoder.encode(pa.array(texts))
    assert token_ids.tolist() == [
        token_id for text in texts for token_id in reference_encode(tokenizer, text)
    ]


@given(
    strategies.lists(
        strategies.tuples(*[strategies.integers(1, 60)] * 2), min_size=1, max_size=5
    ),
    strategies.integers(1, 30),
)
def test_round_robin_schedules_each_token_once_and_resumes_from_offset(
    queues, window_size
):
    sizes, weights = zip(*queues, strict=True)
    scheduler = DeficitRoundRobin(sizes, weights, window_size)
    positions = []
    for queue, size in enumerate(sizes):
        turns = list(scheduler.turns(queue))
        positions += [
            turn.place + offset
            for turn in turns
            for offset in range(turn.end - turn.start)
        ]
        assert list(scheduler.turns(queue, size // 2)) == [
            t for t in turns if t.end > size // 2
        ]
    assert sorted(positions) == list(range(sum(sizes)))


def test_documents_round_trip_through_packed_sequences(spark):
    tokenizer, _ = load(TOKENIZER_FILE)
    texts = [generate_text(n, 37 * n) for n in range(30)] + [
        None,
        "",
        "é🚀\n",
        generate_text("long", 30_000),
    ]
    rows = [
        (n, text, [None, "", "web", "books"][n % 4]) for n, text in enumerate(texts)
    ]
    pieces_df = pack_documents(documents(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA))
    sequences = values(assemble_sequences(pieces_df), "sequence_id", "n_tokens", "ids")
    tokens_by_doc = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id, piece.doc_tokens])
        token_ids = sequences[piece.sequence_id][2][
            piece.offset : piece.offset + piece.length
        ]
        tokens_by_doc[piece.doc_id, piece.doc_tokens] += token_ids
    expected = [[*reference_encode(tokenizer, text), 1] for text in texts]
    assert tokens_by_doc == {
        (n, len(token_ids)): token_ids for n, token_ids in enumerate(expected)
    }
    n_full_sequences, remainder = divmod(sum(map(len, expected)), 2048)
    assert [(n, len(token_ids)) for _, n, token_ids in sequences] == [
        (2048, 2048)
    ] * n_full_sequences + [(remainder, 2048)]


@pytest.mark.parametrize("targets", [None, {"web": 0.2, "code": 0.45}])
def test_windows_meet_mixture_targets_regardless_of_partitioning(
    spark, monkeypatch, targets
):
    sources = ["web", "web", "web", "code", "books"]
    docs_df = documents(
        spark,
        [(n, generate_text(n, n % 50), sources[n % 5]) for n in range(300)],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    config = PackingConfig(sequence_tokens=128, window_sequences=1, targets=targets)
    baseline_pieces = to_sorted_tuples(pack_documents(docs_df, packing=config))
    monkeypatch.setattr("forgelens.llm.packing._LANE_TOKENS", 500)
    pieces = pack_documents(docs_df.coalesce(1), packing=config).collect()
    assert to_sorted_tuples(pieces) == baseline_pieces

    counts_by_window = defaultdict(Counter)
    for piece in pieces:
        counts_by_window[piece.sequence_id][piece.source] += piece.length
    totals = sum(counts_by_window.values(), Counter())
    corpus_shares = {
        source: n_tokens / totals.total() for source, n_tokens in totals.items()
    }
    expected_shares = targets | {"books": 0.35} if targets else corpus_shares
    n_mixed_windows = int(
        min(totals[source] / share for source, share in expected_shares.items()) / 128
    )
    for source, share in expected_shares.items():
        token_counts = [
            counts_by_window[window_id][source] for window_id in range(n_mixed_windows)
        ]
        assert (
            np.abs(
                np.cumsum(token_counts)
                - 128 * share * np.arange(1, n_mixed_windows + 1)
            ).max()
            < 3
        )


def test_packs_null_and_duplicate_ids_without_padding_power_of_two_length(spark):
    rows = [(None, "a", "x"), (1, "a", "y"), (1, "a", "y"), (1, "b", "z")]
    pieces_df = pack_documents(
        documents(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA),
        packing=PackingConfig(max_queues=1),
    )
    assert values(pieces_df, "doc_id", "length") == [(None, 2), (1, 2), (1, 2), (1, 2)]
    (sequence,) = assemble_sequences(pieces_df).collect()
    assert (len(sequence.ids), sequence.offsets) == (8, [0, 2, 4, 6])


@pytest.mark.parametrize("targets", [{"web": 0}, {"web": 0.7, "code": 0.4}])
def test_rejects_invalid_targets(targets):
    with pytest.raises(ValueError, match="targets"):
        PackingConfig(targets=targets)
