"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix and put into another order."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word with the white space before it, or the white space that ends a text.
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


class Markers(NamedTuple):
    """What stands before each part of a rearranged text. None may be empty or overlap itself or another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _between(text: Column, begin: str, end: str) -> Column:
    """What stands between the first ``begin`` and the first ``end`` behind it."""
    rest = F.substring(text, F.instr(text, begin) + len(begin), F.length(text))
    return F.substring_index(rest, end, 1)


def infill_examples(
    docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80, markers: Markers = Markers()
) -> DataFrame:
    """Turn ``share`` percent of the texts of ``docs`` (doc_id, text) into fill-in-the-middle examples.

    A text of n units is cut at two places chosen by a hash of ``seed`` and doc_id, so a
    rerun, or another partitioning, cuts alike. One regular expression for each row,
    with the unit counted by possessive quantifiers, finds all three parts in one match;
    it never backtracks into a unit, so long texts take time in proportion.

    Returns one row per row: doc_id, n_units, form, prefix, middle, suffix and output.
    The form is ``spm`` (suffix, prefix, middle) for ``suffix_first`` percent of the examples,
    ``psm`` (prefix, suffix, middle) for the others, and ``plain`` for texts left as they
    are, whose three parts are null. Texts that are null (they count as empty), empty, or
    hold a marker stay plain. A null doc_id counts as an empty one; rows equal in doc_id
    and text are cut alike. Other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    hashes = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *hashes)
    rows = rows.withColumn("n_units", F.regexp_count("text", F.lit(UNIT)).cast("long"))

    cuts = [F.col(h) % (F.col("n_units") + 1) for h in ("h1", "h2")]
    counts = [F.least(*cuts), F.greatest(*cuts) - F.least(*cuts)]
    pattern = F.format_string(f"(?s)\\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\\z", *counts)
    is_plain = (F.col("text") == "") | (F.col("h3") % 100 >= share)
    for marker in markers:
        is_plain |= F.contains("text", F.lit(marker))
    quoted = [m.replace("\\", "\\\\").replace("$", "\\$") for m in markers]
    cut = F.regexp_replace("text", pattern, F.lit(f"{quoted[0]}$1{quoted[1]}$2{quoted[2]}$3"))
    form = F.when(is_plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.withColumns({"form": form, "cut": F.when(~is_plain, cut)})

    last = F.substring_index("cut", markers.middle, -1)
    rows = rows.withColumns(
        {
            "prefix": _between(F.col("cut"), markers.prefix, markers.suffix),
            "middle": _between(F.col("cut"), markers.suffix, markers.middle),
            "suffix": last,
        }
    )
    spm = F.concat(F.lit(markers.suffix), "suffix", F.lit(markers.prefix), "prefix", F.lit(markers.middle), "middle")
    psm = F.concat(F.lit(markers.prefix), "prefix", F.lit(markers.suffix), "suffix", F.lit(markers.middle), "middle")
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "spm", spm).otherwise(psm)
    return rows.select("doc_id", "n_units", "form", "prefix", "middle", "suffix", output.alias("output"))


def restored_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that an example was made of, from ``output`` and ``form`` alone."""
    middle = F.substring_index(output, markers.middle, -1)
    psm = F.concat(
        _between(output, markers.prefix, markers.suffix), middle, _between(output, markers.suffix, markers.middle)
    )
    spm = F.concat(
        _between(output, markers.prefix, markers.middle), middle, _between(output, markers.suffix, markers.prefix)
    )
    return F.when(form == "plain", output).when(form == "spm", spm).otherwise(psm)
