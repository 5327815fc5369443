"""The operators applied to whole tables: functions of (spark, data_dir).

``data_dir`` holds the tables as ``{name}.parquet``. Tokenizer files are looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.alignment import align_tokens, score_links
from barsmith.llm.exact_dedup import exact_duplicates
from barsmith.llm.infill import infill_examples, restored_text
from barsmith.llm.licenses import license_templates, scan_licenses
from barsmith.llm.mixing import mix_sources, text_tokens
from barsmith.llm.neighbours import nearest_neighbours
from barsmith.llm.packing import pack_documents
from barsmith.llm.passages import remove_shared_passages
from barsmith.llm.quality import fit_quality_scorer, score_quality
from barsmith.llm.simhash import near_duplicates
from barsmith.llm.suffixes import remove_repeats
from barsmith.llm.texts import folded_sha256
from barsmith.llm.toxicity import fit_span_tagger, score_toxicity
from barsmith.sources.tables import read_table, store


#: The same question as ``equal_texts``, in DuckDB's SQL.
EQUAL_TEXTS_SQL = """
WITH folded AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(folded) AS text_sha256
FROM folded
WINDOW same AS (PARTITION BY folded)
"""


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scheduled reading of a document when no source is read more than four times."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", text_tokens(F.col("text")).alias("tokens"), "mix_epoch", "mix_block", "mix_order")


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stands for its text, and a digest of the text."""
    docs = read_table(spark, data_dir, "documents")
    digest = F.lower(F.hex(folded_sha256(F.coalesce("text", F.lit("")))))
    return exact_duplicates(docs.withColumn("text_sha256", digest), carry=("text_sha256",))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of each document."""
    found = scan_licenses(read_table(spark, data_dir, "documents"), license_templates(spark))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from three quarters of the labels; the others are held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    scored = score_toxicity(docs, fit_span_tagger(docs.join(labels, "doc_id")))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, and whether it passes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality_scorer(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its SimHash fingerprint and the smallest document linked to it."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 100 bytes and more that stood before."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as a fill-in-the-middle example, with digests of the example and of the text restored from it."""
    made = infill_examples(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def documents_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 words and more that an earlier one holds."""
    left = remove_shared_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common the pairs are that end together."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = store(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned_documents")
    scores = ["n_links", "n_best", "count_sum"]
    return aligned.join(score_links(aligned), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, F.lit(0)).alias(c) for c in scores), "groups_sha256"
    )
