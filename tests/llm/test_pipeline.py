"""Test each stage of the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    tally,
    collect_tuples,
    with_clashing_columns,
)

FOOTER = "Copyright by nobody at all"


def make_corpus_df(spark, rows):
    extra_columns = {
        "n_chars": length("text").cast("long"),
        "notes": expr("map('lang', 'en')"),
    }
    return with_clashing_columns(
        make_documents_df(spark, rows).withColumns(extra_columns)
    )


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input and each stage's output after a Parquet round trip, keyed by name."""
    rows = [(n, f"{generate_text(n, 60)}\n{FOOTER}", "abc"[n % 3]) for n in range(60)]
    rows += [(60, "too short", "a"), (61, "buy now " * 50, "a")]
    rows += [
        (62, generate_text(62, 3000), "b"),
        (63, generate_text(62, 3000) + " more", "b"),
    ]
    output_dir = tmp_path_factory.mktemp("stages")
    results = {}
    docs_df = results["input"] = make_corpus_df(
        spark, rows + make_edge_case_documents()
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(output_dir)).write.parquet(str(output_dir / name))
        docs_df = results[name] = spark.read.parquet(str(output_dir / name))
    return results


def test_all_stages_except_last_preserve_schema(stages):
    assert all(df.dtypes == stages["input"].dtypes for df in list(stages.values())[:-1])


def test_filters_drop_only_low_quality_and_duplicate_content(stages):
    def get_doc_ids(stage_name):
        return {
            doc_id
            for (doc_id,) in collect_tuples(
                stages[stage_name].filter("doc_id BETWEEN 0 AND 99"), "doc_id"
            )
        }

    assert (
        get_doc_ids("quality_rules")
        == get_doc_ids("line_dedup")
        == {*range(60), 62, 63}
    )
    assert get_doc_ids("near_dedup") == {*range(60), 62}
    assert collect_tuples(
        stages["line_dedup"].filter(col("text").contains(FOOTER)), "doc_id"
    ) == [(0,)]
    assert stages["line_dedup"].filter("n_chars != length(text)").isEmpty()


def test_packing_includes_every_copy_from_mixing(stages):
    mixed_counts = tally(stages["mixing"], "doc_id")
    assert max(mixed_counts.values()) > 1
    assert (
        tally(stages["mixing"], "doc_id", "text").keys()
        < tally(stages["near_dedup"], "doc_id", "text").keys()
    )
    first_pieces = collect_tuples(
        stages["packing"].filter("start = 0"), "doc_id", "doc_tokens"
    )
    assert Counter(piece[:1] for piece in first_pieces) == mixed_counts
    assert stages["packing"].agg(F.sum("length")).first()[0] == sum(
        piece[1] for piece in first_pieces
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
