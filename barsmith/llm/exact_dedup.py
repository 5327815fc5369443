"""Exact duplicates by progressive refinement: length, then a prefix, then the whole text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.filters import FILTER_SLOTS, flag_keys, key_filter
from barsmith.llm.texts import fold_case, folded_sha256
from barsmith.sources.tables import store

def _repeated(keys: DataFrame, slots: int) -> DataFrame:
    """A filter for the keys that occur more than once."""
    return key_filter(keys.groupBy("key").count().filter("count > 1"), slots)


def exact_duplicates(
    docs: DataFrame, carry: tuple[str, ...] = (), prefix_chars: int = 128, filter_slots: int = FILTER_SLOTS
) -> DataFrame:
    """Find documents whose texts are equal once A-Z are in lower case.

    Three passes read less and less: all lengths are counted, then a hash of the
    first ``prefix_chars`` characters for rows whose length repeats, then a SHA-256 of
    the whole text for rows whose length and prefix repeat. What repeats is passed
    on as a bitmap of fixed size, so texts are never shuffled; a bit shared by chance
    only costs a needless hash.

    Returns one row per input row: doc_id, keep_id (the largest doc_id among equal
    texts), group_size (rows with that text), kept, and the columns named in ``carry``.
    A null text counts as empty. Rows without a doc_id are kept only if no row of
    their group has one; rows equal in doc_id and text stay or go together.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    length = F.octet_length(text)
    prefix = F.struct(length, F.xxhash64(fold_case(F.left(text, F.lit(prefix_chars)))))

    lengths = _repeated(docs.select(length.alias("key")), filter_slots)
    same_length = flag_keys(docs.select("text"), length, lengths, "_same_length", filter_slots).filter("_same_length")
    prefixes = _repeated(same_length.select(prefix.alias("key")), filter_slots)

    rows = docs.select(F.col("doc_id").cast("long"), *carry, text.alias("text"))
    rows = flag_keys(rows, length, lengths, "_same_length", filter_slots)
    rows = flag_keys(rows, F.when(F.col("_same_length"), prefix), prefixes, "_same_prefix", filter_slots)
    whole = F.when(F.col("_same_length") & F.col("_same_prefix"), F.col("text"))
    hashed = store(
        rows.select("doc_id", *carry, folded_sha256(whole).alias("_digest")),
        "exact_duplicates",
    )
    groups = hashed.filter("_digest is not null").groupBy("_digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    # stored, so that the join can split a text that very many rows share
    groups = store(groups.filter("group_size > 1"), "equal_texts")
    out = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *carry]
    # texts without a digest have no copies, and would all meet in one task of the join
    copies = hashed.filter("_digest is not null").join(groups, "_digest", "left")
    copies = copies.unionByName(hashed.filter("_digest is null"), allowMissingColumns=True)
    return copies.withColumns(
        {
            "keep_id": F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")),
            "group_size": F.coalesce("group_size", F.lit(1).cast("long")),
        }
    ).select(*out)
