"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the landed tables, and returns the documents it keeps with all their
columns; the last returns packed pieces. ``run`` writes every stage's result to the
shared folder before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.exact_dedup import exact_duplicates
from barsmith.llm.mixing import mix_sources
from barsmith.llm.packing import pack_documents
from barsmith.llm.quality import fit_quality_scorer, score_quality
from barsmith.llm.queries import tokenizer_file
from barsmith.llm.simhash import near_duplicates
from barsmith.sources.tables import read_table, store


def _set_apart(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and the whole row beside them, whatever its columns are called."""
    return docs.select("doc_id", "text", "source", F.struct(*[docs[c] for c in docs.columns]).alias("document"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality scorer, trained on these documents, finds more likely bad than good.

    A null or empty text has no sign of either and is judged as such, like any other.
    """
    scored = score_quality(_set_apart(docs), fit_quality_scorer(docs))
    return scored.filter("quality >= 0.5").select("document.*")


def drop_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts. Rows without a doc_id stay."""
    dropped = store(exact_duplicates(docs).filter("not kept").select("doc_id"), "equal_documents")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of linked fingerprints. Rows without a doc_id stay."""
    # stored, so that the planner knows how few they are and need not shuffle the texts
    dropped = store(near_duplicates(docs).filter("doc_id <> component_id").select("doc_id"), "similar_documents")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat the documents of smaller sources, up to four times, towards the size of the largest; none is dropped.

    The readings are shuffled, so that those of one document lie apart and the sources are mixed throughout.
    """
    mixed = mix_sources(_set_apart(docs), budget_share=None, max_repeats=4.0).select("mix_order", "document")
    return mixed.repartition("mix_order", "document.text").sortWithinPartitions("mix_order").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens, one row per piece."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_equal_texts),
    ("SimHash near-dedup", drop_similar_texts),
    ("mixing sources to target weights", balance_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
