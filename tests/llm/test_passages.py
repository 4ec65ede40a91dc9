"""Test chaining and alignment against quadratic references, and detection of synthetic copies."""

import random
from collections import defaultdict

import pytest

from obsflow.llm.chaining import align_chain, best_chains, chain_scores, edit_distance
from obsflow.llm.passages import _PassageSearch, find_copied_passages, remove_passages
from obsflow.operators.skew import tiled_join
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_tuples,
    with_clashing_columns,
    words_of,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def perturb_text(text, interval):
    words = text.split()
    for i, pos in enumerate(range(len(words) - interval, 0, -interval)):
        words[pos : pos + 1] = [["NEW"], [], [words[pos], "NEW"]][i % 3]
    return " ".join(words)


@pytest.mark.parametrize("seed", range(20))
def test_chaining_matches_quadratic_reference(seed):
    rng = random.Random(seed)
    matches = [(pos, rng.randrange(60)) for pos in sorted(rng.sample(range(200), 50))]
    scores = []
    for x, y in matches:
        gains = (
            score - (x - a) - (y - b) for score, (a, b) in zip(scores, matches) if b < y
        )
        scores.append(30 + max([0, *gains]))
    assert chain_scores(matches, 30)[0] == scores
    chains = list(best_chains(matches, 30))
    assert sorted(match for chain in chains for match in chain) == matches
    assert all(
        a < c and b < d for chain in chains for (a, b), (c, d) in zip(chain, chain[1:])
    )


def test_edit_distance_matches_levenshtein():
    rng = random.Random(6)
    for _ in range(2000):
        left, right = (rng.choices("abc", k=rng.randrange(12)) for _ in range(2))
        assert edit_distance(left, right) == levenshtein(left, right), (left, right)


def test_aligns_passage_before_low_identity_gap():
    text = [*range(52), *range(100, 122), *range(60, 68)]
    source = [*range(52), *range(200, 222), *range(60, 68)]
    assert list(align_chain(text, source, [(3, 3), (40, 40), (74, 74)], 50, 0.8)) == [
        (0, 52, 0, 52, 0)
    ]


@pytest.fixture(scope="module")
def rows():
    original = generate_text(1, 200)
    boilerplate = generate_text(2, 48)
    bodies = [
        original,
        original.upper().replace("É", "é").replace("Ñ", "ñ"),
        perturb_text(original, 20),
        " ".join(original.split()[20:69]),
        " ".join(original.split()[100:150]),
        boilerplate,
        f"{boilerplate} two more",
        f"{boilerplate} two more",
        "again and " * 80,
        "again and " * 70,
        f"{generate_text(3, 60)} {generate_text(3, 60)}",
        *[generate_text(4, 70)] * 30,
    ]
    generated_rows = [
        (n, f"{generate_text(100 + n, 30)} {text} {generate_text(200 + n, 30)}", "a")
        for n, text in enumerate(bodies)
    ]
    return generated_rows + make_edge_case_documents()


@pytest.fixture(scope="module")
def passages(spark, rows):
    return find_copied_passages(with_clashing_columns(make_documents_df(spark, rows)))


def test_finds_each_copy_once_without_false_positives(passages):
    columns = (
        "doc_id",
        "source_doc_id",
        "start_word",
        "stop_word",
        "source_start_word",
        "edits",
    )
    assert sorted(collect_tuples(passages.filter("doc_id != 9"), *columns)) == [
        (1, 0, 30, 230, 30, 0),
        (2, 0, 30, 230, 30, 9),
        (4, 0, 30, 80, 130, 0),
        (7, 6, 30, 80, 30, 0),
        *((copy_id, 11, 30, 100, 30, 0) for copy_id in range(12, 41)),
        (908, -909, 0, 90, 0, 0),
    ]


def test_reported_edits_bound_edit_distance_and_meet_thresholds(rows, passages):
    words = {
        doc_id: words_of(ascii_lower(text or "")) for doc_id, text, _ in reversed(rows)
    }
    for passage in passages.collect():
        copied = words[passage.doc_id][passage.start_word : passage.stop_word]
        source = words[passage.source_doc_id][
            passage.source_start_word : passage.source_stop_word
        ]
        assert (
            levenshtein(copied, source)
            <= passage.edits
            <= min(0.2 * len(copied), len(copied) - 50)
        )


def test_passages_cover_every_window_seen_in_an_earlier_document(rows, passages):
    covered = defaultdict(set)
    first_doc_by_window = {}
    for doc_id, start, stop in collect_tuples(
        passages, "doc_id", "start_word", "stop_word"
    ):
        covered[doc_id].update(range(start, stop))
    for doc_id, text in sorted(
        (n, text) for n, text, _ in rows if n is not None and text
    ):
        words = words_of(ascii_lower(text))
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                assert covered[doc_id] >= set(range(start, start + 50)), (doc_id, start)


def test_remove_passages_keeps_first_occurrence(spark, rows, passages):
    deduplicated_df = remove_passages(
        with_clashing_columns(make_documents_df(spark, rows)), passages
    )
    texts = dict(result_rows := collect_tuples(deduplicated_df, "doc_id", "text"))
    assert (
        len(result_rows) == len(rows) and texts[0] == rows[0][1] and texts[901] is None
    )
    assert texts[2] == f"{generate_text(102, 30)} {generate_text(202, 30)}"


def test_finds_edited_copy_when_seeds_first_occur_in_excerpts(spark):
    rows = []
    for n in range(0, 200, 10):
        words = generate_text(300 + n, 60).split()
        texts = (
            words[:49],
            words[11:],
            words[5:54],
            words,
            [*words[:49], "NEW", *words[50:]],
        )
        for doc_id, text in enumerate(texts, n):
            rows.append(
                (doc_id, " ".join([generate_text(500 + doc_id, 30), *text]), "a")
            )
    passages_df = find_copied_passages(make_documents_df(spark, rows))
    columns = "doc_id", "source_doc_id", "start_word", "stop_word", "edits"
    assert sorted(collect_tuples(passages_df, *columns)) == [
        (n, n - 1, 30, 90, 1) for n in range(4, 200, 10)
    ]


def make_near_duplicate_pair(seed):
    """Return an original text and a 60- to 100-word copy with 0.8 to 0.9 sequence identity."""
    rng = random.Random(seed)
    words = generate_text(10_000 + seed, length := rng.randint(60, 100)).split()
    n_edits = rng.randint(-(-length // 10), min(length // 5, length - 50))
    evenly_spaced = [(2 * n + 1) * length // (2 * n_edits) for n in range(n_edits)]
    original = list(words)
    for pos in sorted(
        rng.sample(range(length), n_edits) if seed % 2 else evenly_spaced, reverse=True
    ):
        original[pos : pos + 1] = rng.choice(
            [["OLD"], [], [words[pos], "OLD"]][: 1 + seed % 3]
        )
    return " ".join(original), " ".join(words)


def test_finds_all_copies_down_to_min_identity(spark):
    texts = [text for seed in range(600) for text in make_near_duplicate_pair(seed)]
    texts = [
        f"{generate_text(20_000 + n, 40)} {t} {generate_text(30_000 + n, 40)}"
        for n, t in enumerate(texts)
    ]
    docs_df = make_documents_df(spark, [(n, text, "a") for n, text in enumerate(texts)])
    passage_rows = find_copied_passages(docs_df.repartition(5)).collect()
    assert len({passage.doc_id for passage in passage_rows}) == 600
    for (
        doc_id,
        start,
        stop,
        source_id,
        source_start,
        source_stop,
        edits,
        *_,
    ) in passage_rows:
        copied = texts[doc_id].split()[start:stop]
        source = texts[source_id].split()
        assert doc_id % 2 and source_id == doc_id - 1
        distance = levenshtein(copied, source[source_start:source_stop])
        assert distance <= edits <= min(len(copied) // 5, len(copied) - 50)


def test_finds_source_despite_many_earlier_excerpts_in_other_partitions(spark):
    words = generate_text(5, 60).split()
    texts = [words[:49], words[11:]] * 20 + [words, [*words[:49], "NEW", *words[50:]]]
    rows = [(n, " ".join([f"own{n}"] * 9 + text), "a") for n, text in enumerate(texts)]
    passages_df = find_copied_passages(
        make_documents_df(spark, rows).repartitionByRange(8, "doc_id")
    )
    assert collect_tuples(
        passages_df, "doc_id", "source_doc_id", "start_word", "stop_word"
    ) == [(41, 40, 9, 69)]


def test_frequent_probe_does_not_fan_out_to_every_matching_shard(spark, monkeypatch):
    row_counts = []

    def counting_join(probes_df, *args):
        joined_df = tiled_join(probes_df, *args)
        row_counts.append((probes_df.count(), joined_df.count()))
        return joined_df

    monkeypatch.setattr("obsflow.llm.sweep.tiled_join", counting_join)
    rows = [(n, f"{f'own{n} ' * 20}{generate_text(6, 48)}", "a") for n in range(40)]
    assert find_copied_passages(
        make_documents_df(spark, rows).repartitionByRange(8, "doc_id")
    ).isEmpty()
    [(n_probes, n_joined)] = row_counts
    assert 0 < n_joined <= n_probes


def test_batched_seeds_match_per_document_seeds():
    texts = [generate_text(n % 7, 45 + n) for n in range(40)] + ["again and " * 80] * 2
    rows = list(enumerate(text.encode() for text in texts))

    def compute_seeds(batch):
        results = _PassageSearch(50, 0.8, 8, 12).seed(iter(batch))
        return [
            (row, codes, list(zip(positions, seeds)))
            for row, codes, seeds, positions in results
        ]

    assert compute_seeds(rows) == [
        result for row in rows for result in compute_seeds([row])
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_copied_passages(make_documents_df(spark, [])).isEmpty()
