"""Test sequence packing against the tokenizer and a reference deficit round-robin scheduler."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from obsflow.llm.packing import assemble_sequences, pack_documents
from obsflow.llm.round_robin import RoundRobin
from obsflow.llm.tokenizing import Encoder, default_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)


def reference_deficit_round_robin(schedule):
    """Run deficit round-robin sequentially and return each token as ``(queue, position in queue)``."""
    emitted = [0] * len(schedule.lengths)
    deficits = [0] * len(schedule.lengths)
    output = []
    while len(output) < sum(schedule.lengths):
        for queue, quantum in enumerate(schedule.quanta):
            deficits[queue] += quantum
            while deficits[queue] >= schedule.unit * 2**20:
                deficits[queue] -= schedule.unit * 2**20
                stop = min(emitted[queue] + schedule.unit, schedule.lengths[queue])
                output += [(queue, token) for token in range(emitted[queue], stop)]
                emitted[queue] = stop
    return output


@pytest.mark.parametrize("seed", range(25))
def test_schedule_ranges_match_sequential_reference(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([0, 1, 30, 200]) for _ in range(4)]
    weights = [rng.choice([0.05, 1, 3]) for _ in lengths]
    schedule = RoundRobin.weighted(lengths, weights, 16, unit=rng.choice([1, 5, 40]))
    expected = reference_deficit_round_robin(schedule)
    range_size = rng.randint(1, 50)
    for start in range(0, len(expected) + range_size, range_size):
        turns = schedule.turns(start, start + range_size)
        actual = [
            (queue, offset + n)
            for _, queue, offset, count in turns
            for n in range(count)
        ]
        assert actual == expected[start : start + range_size]
        prefix_counts = Counter(queue for queue, _ in expected[:start])
        assert schedule.sent_before(start) == [
            prefix_counts[queue] for queue in range(4)
        ]
    assert [schedule.position_of(*token) for token in expected] == list(
        range(len(expected))
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(spark, name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    rng = random.Random(4)
    fragments = [
        *"aabJTIÉéß×÷ÿΣς語1.,.,;' \n\t\x0b\x1c\x00\x85 ́̈̌",
        "'s",
        "'LL",
        "\U0001f600",
    ]
    fragments += ["the", " of "] * 3
    special_tokens = ["<|endoftext|>", "<|ENDOFTEXT|>"]
    encoder = Encoder(spark, path, 1)
    tokenizer = Tokenizer.from_file(path)
    for extra in ([], [], special_tokens):
        texts = ["".join(rng.choices(fragments + extra, k=n % 60)) for n in range(1500)]
        for text, ids in zip(
            texts, encoder.encode([text.encode() for text in texts]), strict=True
        ):
            expected = tokenizer.encode(text, add_special_tokens=False).ids + [1]
            assert np.frombuffer(ids, encoder.dtype).tolist() == expected, text
    assert encoder.encode([b""]) == [b"\x01\x00"]


def test_chunked_encoding_matches_unchunked_encoding(spark, monkeypatch):
    encoder = Encoder(spark, default_tokenizer_path(), 1)
    texts = [generate_text(1, 500).encode(), b"a b"]
    expected = encoder.encode(texts)
    monkeypatch.setattr("obsflow.llm.tokenizing._PART_BYTES", 300)
    assert encoder.encode(texts) == expected


def test_packs_each_token_exactly_once_without_gaps(spark):
    rows = [
        (n, generate_text(n, n * 3), f"s{n % 5}") for n in range(60)
    ] + make_edge_case_documents()
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    segments = (
        pack_documents(docs_df, window=512, max_queues=3, stretch_windows=8)
        .toArrow()
        .to_pylist()
    )

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = Counter()
    actual = Counter()
    for doc_id, text, source in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.update((doc_id, source, len(ids), *token) for token in enumerate(ids))
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        ids, doc_key = np.frombuffer(segment["ids"], "<u4").tolist(), (
            segment["doc_id"],
            segment["source"],
        )
        actual.update(
            (*doc_key, segment["doc_tokens"], *token)
            for token in enumerate(ids, segment["start"])
        )
        assert (segment["sequence_id"], segment["offset"]) == divmod(position, 512)
        assert 0 < segment["length"] == len(ids) <= 512 - segment["offset"]
        position += len(ids)
    assert actual == expected
    assert len({segment["row_id"] for segment in segments}) == len(rows)


@pytest.mark.parametrize("weights", [None, {"a": 0.5, "b": 0.3, None: 0.2}])
def test_windows_match_target_mixture_until_a_queue_is_exhausted(spark, weights):
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_text(n, 40), ["a", "a", "a", "b", None][n % 5])
            for n in range(100)
        ],
    )
    segments_df = pack_documents(docs_df, weights, window=101, stretch_windows=3)
    windows = defaultdict(Counter)
    for sequence_id, source, length in collect_tuples(
        segments_df, "sequence_id", "source", "length"
    ):
        windows[sequence_id][source] += length
    totals, running_totals = sum(windows.values(), Counter()), Counter()
    shares = weights or {
        source: n_tokens / totals.total() for source, n_tokens in totals.items()
    }
    for window_index in range(len(windows)):
        running_totals += windows[window_index]
        if any(running_totals[source] == totals[source] for source in shares):
            break
        for source, share in shares.items():
            assert windows[window_index][source] == pytest.approx(101 * share, abs=3)
            assert running_totals[source] == pytest.approx(
                101 * share * (window_index + 1), abs=3
            )
    assert window_index > len(windows) * (0.6 if weights else 0.97)


def test_windows_preserve_source_shares_when_sources_outnumber_queues(spark):
    rows = [(n, generate_text(n, 20), f"s{n // 2}") for n in range(160)] + [
        (160, generate_text(160, 900), "long")
    ]
    segments_df = pack_documents(
        make_documents_df(spark, rows), window=1024, stretch_windows=3
    )
    windows = defaultdict(Counter)
    for sequence_id, source, length in collect_tuples(
        segments_df, "sequence_id", "source", "length"
    ):
        windows[sequence_id][source] += length
    totals = sum(windows.values(), Counter())
    assert len(totals) == 81 and len(windows) > 10
    for window_index in range(len(windows) - 1):
        for source, n_tokens in totals.items():
            expected_tokens = 1024 * n_tokens / totals.total()
            tolerance = (
                0.2 * expected_tokens if source == "long" else expected_tokens + 2
            )
            assert windows[window_index][source] == pytest.approx(
                expected_tokens, abs=tolerance
            ), (window_index, source)


@pytest.mark.parametrize("n_words, last_length", [(18, 16), (19, 4)])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, n_words, last_length):
    segments_df = pack_documents(
        make_documents_df(spark, [(1, "the " * n_words, "a")]), window=16
    )
    (_, _, first_ids), (_, n_tokens, last_ids) = sorted(
        collect_tuples(
            assemble_sequences(segments_df, 16), "sequence_id", "n_tokens", "input_ids"
        )
    )
    assert (
        len(set(first_ids)) == 1 and len(first_ids) == 16 and n_tokens == n_words - 15
    )
    assert last_ids == first_ids[: n_tokens - 1] + [1] + [0] * (last_length - n_tokens)


def test_empty_input_returns_no_rows_and_zero_weight_raises(spark):
    assert assemble_sequences(pack_documents(make_documents_df(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        pack_documents(make_documents_df(spark, []), {"a": 0})
