"""Per-ticker CSV bar files: reading, header matching, validation and rejects.

Files are handled as a table of lines (file_path, line_no, line). A real folder
is read into that form by ``read_bar_lines``, each file whole as one record, so
line numbers are exact and a file is never split between tasks; a landed copy
of the lines works the same way. Everything after that is column expressions
and joins on ``file_path``.

Headers are matched to the bar names by name, case ignored, in any order, so
files with capitalised, reordered, short or long headers line up; the schema of
the result is declared, never inferred. A file with any malformed line is
rejected whole and reported, and the other files go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.columns import parse_bar_time
from barsmith.schemas import BAR_COLUMNS, OHLCV

# Folder of the per-ticker files, relative to the data root.
DEFAULT_FOLDER = "data/raw/eod"
# The six names a bar file header may hold, in any case and order.
BAR_FILE_COLUMNS = ["date", *OHLCV]


def read_bar_lines(spark: SparkSession, root: str, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """The lines of the ``*.csv`` files directly in ``root/folder`` (not sub-folders).

    Returns (file_path, line_no, line) with ``file_path`` relative to ``root``
    and line numbers from 1. A final newline does not make an extra empty line.
    """
    glob = f"{root.rstrip('/')}/{folder}/*.csv"
    files = spark.read.text(glob, wholetext=True).select(
        F.col("value"), F.col("_metadata.file_name").alias("name")
    )
    lines = F.split(F.regexp_replace("value", r"\n$", ""), "\n", -1)
    return files.select(
        F.concat(F.lit(f"{folder}/"), F.col("name")).alias("file_path"),
        F.posexplode(lines).alias("pos", "line"),
    ).select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def files_in_folder(lines: DataFrame, folder: str = DEFAULT_FOLDER, suffix: str = ".csv") -> DataFrame:
    """Lines of files directly in ``folder`` whose name ends in ``suffix``."""
    pattern = "^" + folder.rstrip("/").replace(".", r"\.") + r"/[^/]+" + suffix.replace(".", r"\.") + "$"
    return lines.filter(F.col("file_path").rlike(pattern))


def _strip_cr(col):
    return F.regexp_replace(col, "\r$", "")


def normalize_headers(lines: DataFrame) -> DataFrame:
    """Each file's header line and its column names, lower-cased, in file order."""
    headers = lines.filter(F.col("line_no") == 1)
    names = F.transform(F.split(_strip_cr(F.col("line")), ",", -1), lambda c: F.lower(c))
    return headers.select("file_path", F.col("line").alias("header"), names.alias("columns"))


def parse_bar_timestamps(lines: DataFrame) -> DataFrame:
    """Date text of each data line (up to the first comma) parsed as wall-clock time."""
    data = lines.filter(F.col("line_no") > 1)
    text = F.substring_index(_strip_cr(F.col("line")), ",", 1)
    return data.select("file_path", "line_no", text.alias("date_text")).withColumn(
        "date", parse_bar_time(F.col("date_text"))
    )


def ticker_of(file_path):
    """The ticker a file holds: its name without the .csv suffix, case kept."""
    return F.regexp_extract(file_path, r"([^/]+)\.csv$", 1)


#: A number field: digits with an optional sign, point and exponent.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Every data line parsed by its file's header, with a ``malformed`` flag.

    A line is malformed when its field count differs from the header's, a number
    field is neither empty nor a number, or the date is not yyyy-MM-dd HH:mm:ss.
    """
    headers = normalize_headers(lines).select("file_path", "columns")
    data = lines.filter(F.col("line_no") > 1).select(
        "file_path", "line_no", F.split(_strip_cr(F.col("line")), ",", -1).alias("fields")
    )
    joined = data.join(headers, "file_path")

    def raw(name: str):
        pos = F.array_position(F.col("columns"), name)
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))

    values = {c: raw(c) for c in BAR_FILE_COLUMNS}
    # a cast alone also takes 12d, NaN and Infinity
    parsed_num = {c: F.when(values[c].rlike(NUMBER), values[c].try_cast("double")) for c in OHLCV}
    date_text = values["date"]
    bad_number = F.lit(False)
    for c in OHLCV:
        bad_number = bad_number | (
            values[c].isNotNull() & (values[c] != "") & parsed_num[c].isNull()
        )
    date = parse_bar_time(date_text)
    bad_date = date_text.isNotNull() & date.isNull()
    bad_count = F.size("fields") != F.size("columns")
    return joined.select(
        "file_path",
        "line_no",
        date.alias("date"),
        *(F.when(~bad_count, parsed_num[c]).alias(c) for c in OHLCV),
        ticker_of(F.col("file_path")).alias("ticker"),
        (bad_count | bad_number | bad_date).alias("malformed"),
    )


def header_rejects(lines: DataFrame) -> DataFrame:
    """Files whose header names none of the six bar columns."""
    headers = normalize_headers(lines)
    known = F.array(*(F.lit(c) for c in BAR_FILE_COLUMNS))
    return headers.filter(~F.arrays_overlap(F.col("columns"), known)).select("file_path")


def rejected_files(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per rejected file: its ticker, malformed-line count and first bad line.

    A header naming no bar column counts as a bad line 1.
    """
    bad_lines = parsed.filter("malformed").select("file_path", "line_no")
    bad_headers = header_rejects(lines).select("file_path", F.lit(1).cast("int").alias("line_no"))
    return (
        bad_lines.unionByName(bad_headers)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_bad_line"))
        .select("file_path", ticker_of(F.col("file_path")).alias("ticker"), "bad_lines", "first_bad_line")
    )


def scan_bars(parsed: DataFrame, rejects: DataFrame) -> DataFrame:
    """Bars of every file not rejected, in the declared bar schema; repeats kept."""
    return parsed.join(rejects.select("file_path"), "file_path", "left_anti").select(*BAR_COLUMNS)
