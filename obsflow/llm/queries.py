"""Queries that run each corpus operator on its full table, all taking ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from obsflow.llm.frames import text_bytes
from obsflow.llm.lines import drop_repeated_lines
from obsflow.llm.mixing import mix_sources
from obsflow.llm.nearest import quantize, top_inner_products
from obsflow.llm.packing import pack_documents
from obsflow.llm.passages import find_copied_passages
from obsflow.llm.quality import evaluate_documents
from obsflow.llm.quotations import format_chats, thread_messages
from obsflow.llm.simhash import near_duplicate_groups
from obsflow.llm.suffixes import remove_repeated_strings
from obsflow.llm.warc import describe_records, read_chunks, write_pages
from obsflow.sources.files import create_temp_dir, temporary_folder


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, downweighting large sources with temperature sampling."""
    return mix_sources(load(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as messages and role-tagged text, in reply order and without quotes."""
    return format_chats(thread_messages(load(spark, data_dir, "conversations")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every 50th id, excluding self-matches."""
    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors, is_query=col("vec_id") % 50 == 0, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT row_number() OVER () AS row_no, vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT q.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY q.row_no ORDER BY list_dot_product(q.v, c.v) DESC, c.vec_id)::INT AS rank,
    c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
FROM vectors q JOIN vectors c ON q.row_no <> c.row_no
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule and host filters."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reason_cols = ("failed_rules", "host", "host_failure_rate", "host_rejected")
    evaluated = evaluate_documents(load(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", *reason_cols)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each chunk."""
    return pack_documents(load(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document counts and the remainder's hash."""
    cleaned = remove_repeated_strings(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id", "component_size")


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words copied from earlier documents, with or without edits."""
    return find_copied_passages(load(spark, data_dir, "documents")).drop("row")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record."""
    with temporary_folder(
        spark, create_temp_dir(spark, "warc"), "archives"
    ) as temp_dir:
        write_pages(load(spark, data_dir, "pages"), f"{temp_dir}/pages")
        records = describe_records(read_chunks(spark, f"{temp_dir}/pages"))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page_id").alias("refers_to"),
        "url",
        "intact",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return per-document counts and the remainder's hash."""
    cleaned = drop_repeated_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(text_bytes(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), numbered AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM numbered
), judged AS (
    SELECT *, length(line_key) >= 10
        AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""
