"""Plans that run each corpus operator with production settings, plus reference SQL for some of the results.

Input tables are read from a single directory:

    documents.parquet    doc_id, text, lang, source, n_chars
    labels.parquet       doc_id, toxic (for a subset of the documents)
    benchmark.parquet    item_id, text
    embeddings.parquet   vec_id, embedding
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tidewake.llm.decontamination import find_contamination
from tidewake.llm.deobfuscation import fit_character_model
from tidewake.llm.embedding_dedup import link_embeddings
from tidewake.llm.language import fit_language_model, identify_language
from tidewake.llm.licenses import scan_licenses
from tidewake.llm.near_dedup import cluster_near_duplicates
from tidewake.llm.packing import tokenize_and_chunk, pack_sequences
from tidewake.llm.pii import pseudonymize
from tidewake.llm.suffix_dedup import remove_duplicate_substrings
from tidewake.llm.token_files import with_checksums, read_tokens, write_tokens
from tidewake.llm.tokenizing import Encoder
from tidewake.llm.toxicity import fit_toxicity, score_toxicity
from tidewake.session import new_scratch_path

# Spark redacts a config value from its logs if the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tidewake.pseudonyms.secret"

# For demos only: anyone can reverse pseudonyms generated with this key.
DEMO_KEY = "demonstration"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the packed 2048-token sequences, with a checksum instead of its token ids."""
    chunks = tokenize_and_chunk(docs, Encoder.from_file("byte_bpe_50k.json", end_id=0))
    return pack_sequences(
        chunks.select(
            "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
        )
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and summarize the result for each document."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


SUFFIX_DEDUP_SQL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), repeated AS (
    SELECT n, start FROM (SELECT n, bytes, unnest(range(octet_length(bytes) - 399)) AS start FROM texts)
    QUALIFY count(*) OVER (PARTITION BY md5_number(bytes[start + 1:start + 400])) > 1
), gaps AS (
    SELECT n, start AS gap_end, lag(start + 400) OVER (PARTITION BY n ORDER BY start) AS gap_start FROM repeated
), cuts AS (
    SELECT n, max(gap_end) + 400 AS tail,
           list([coalesce(gap_start, 0), gap_end] ORDER BY gap_end)
               FILTER (gap_start IS NULL OR gap_start < gap_end) AS kept
    FROM gaps GROUP BY n
), rests AS (
    SELECT doc_id, bytes, coalesce(len(kept), 0) AS n_spans, unhex(concat(
        array_to_string([hex(bytes[gap[1] + 1:gap[2]]) FOR gap IN kept], ''),
        hex(bytes[coalesce(tail, 0) + 1:])
    )) AS rest
    FROM texts LEFT JOIN cuts USING (n)
)
SELECT doc_id, octet_length(bytes) AS n_bytes, octet_length(bytes) - octet_length(rest) AS n_removed, n_spans,
       sha256(rest) AS kept_sha256
FROM rests
"""


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences."""
    return packing_manifest(read_table(spark, sf_dir, "documents"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license notices, with the highest-coverage notice expanded into columns."""
    scanned = scan_licenses(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    best_notice_sql = "get(filter(licenses, notice -> notice.coverage = top), 0)"
    with_max_coverage = scanned.selectExpr(
        "doc_id", "licenses", "array_max(licenses.coverage) AS top"
    )
    return with_max_coverage.selectExpr("*", f"{best_notice_sql} AS best").selectExpr(
        "doc_id",
        "size(licenses) AS n_notices",
        "best.*",
        "to_json(licenses) AS notices",
    )


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "array_min(leaks.edits) AS min_edits",
        "to_json(leaks) AS leaks",
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained on an 80% split of the labels."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", _is_held_out(5, 0)
    )
    train_labels = read_table(spark, sf_dir, "labels").where(~_is_held_out(5, 0))
    model = fit_toxicity(docs, train_labels, fit_character_model(docs))
    return score_toxicity(docs, model).selectExpr(
        "doc_id", "held_out", "toxicity AS score", "int(toxicity >= 0.5) AS predicted"
    )


def token_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to Parquet and read them back with checksums."""
    path = new_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, sf_dir, "documents"),
        path,
        Encoder.from_file("word_bpe_49k.json", end_id=1),
    )
    return with_checksums(read_tokens(spark, path))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language using a model trained on a 75% split of the documents."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4, 2)
    )
    return identify_language(
        docs, fit_language_model(docs.where("NOT held_out"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.bits_per_byte",
    )


def pii_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document's text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key(spark)).selectExpr(
        "doc_id",
        "text",
        "size(pii) AS n_replaced",
        "array_join(sort_array(array_distinct(pii)), ',') AS kinds",
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity of at least 0.95, and its connected component."""
    return link_embeddings(read_table(spark, sf_dir, "embeddings"))
