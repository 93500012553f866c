"""Removal of passages of three lines or more that stand earlier in the same or another document.

Lines of more than 16 words are wrapped first, so a repeated paragraph is found
as well.  The words themselves decide where, so after a shift the wraps of a
repeated passage soon fall in the same places again; only where no word decides
for 16 words does their count.  Every window of three consecutive lines is hashed; a window's
first occurrence in order of doc_id stays, later ones go, and overlapping
windows merge into one removed passage.  An occurrence that overlaps its own
first one, as in a run of equal lines, loses only the lines after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\f\r"
WRAP_WORDS = 16
WINDOW = 3

# A word that ends in one of these characters, about a quarter of all, can end a piece.
# ASCII is listed by character and tried first, which is faster than many ranges.
_ASCII = "".join(f"\\u{c:04x}" for c in range(128) if c % 16 < 4)
_OTHERS = "".join(f"\\u{c:04x}-\\u{c + 3:04x}" for c in range(128, 0xE00, 16))
ENDS = rf"[{_ASCII}]|(?![\x00-\x7F])[{_OTHERS}]"
BLANK = r"[^\S\n]"
# The last word can end a piece, and none of the three words after it can.
WRAP = rf"(?<={ENDS})(?:{BLANK}++\S++(?<!{ENDS})){{3}}"
PIECE = (rf"(?<![^\n])(?:{BLANK}*+\S++){{1,{WRAP_WORDS}}}+{BLANK}*+(?:\n|(?![\s\S]))"
         rf"|(?:{BLANK}*+\S++(?={BLANK}++\S)(?!{WRAP})){{0,{WRAP_WORDS - 1}}}+{BLANK}*+\S++{BLANK}*+\n?+"
         rf"|{BLANK}*+\n|{BLANK}++")


def _pieces(text: Column) -> Column:
    """The text cut after line ends and wraps, WRAP_WORDS words at most; joined, the pieces are the text."""
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def _windows(documents: DataFrame) -> DataFrame:
    """doc_id, version, lines (positions of the window's lines), window (hash)."""
    lines = F.filter(
        F.transform(_pieces(F.col("text")), lambda p, i: F.struct(
            i.alias("at"), F.rtrim(p, F.lit(WHITE_SPACE)).alias("line"))),
        lambda x: x["line"] != "")
    hashed = F.transform(lines, lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("h")))

    def windows(s: Column) -> Column:
        return F.transform(F.slice(s, 1, F.greatest(F.size(s) - (WINDOW - 1), F.lit(0))), lambda _, i: F.struct(
            F.xxhash64(*(F.get(s, i + k)["h"] for k in range(WINDOW))).alias("window"),
            F.array(*(F.get(s, i + k)["at"] for k in range(WINDOW))).alias("lines")))

    # The text is hashed before the windows are dealt out, once and not for every window.
    rows = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    rows = rows.select("doc_id", "version", F.explode_outer(
        F.get(F.transform(F.array(hashed), windows), F.lit(0))).alias("w"))
    return rows.where("w is not null").select("doc_id", "version", "w.*")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id, version (hash of the text), gone: positions of the lines to remove."""
    windows = stored(_windows(documents), "windows")
    place = F.struct("doc_id", "version", F.get("lines", F.lit(WINDOW - 1)).alias("last"))
    repeats = stored(windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                     .where("n > 1").select("window", "first"), "repeated-windows")
    later = windows.join(repeats, "window").where(~place.eqNullSafe(F.col("first")))
    same_text = F.struct("doc_id", "version").eqNullSafe(F.struct("first.doc_id", "first.version"))
    lines = F.when(same_text, F.filter("lines", lambda at: at > F.col("first.last"))).otherwise(F.col("lines"))
    return later.groupBy("doc_id", "version").agg(
        F.array_distinct(F.flatten(F.collect_set(lines))).alias("gone"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with later occurrences of repeated passages cut from ``text``.

    All rows and columns stay; a text that is wholly repeated becomes empty and
    a null text stays null.  Texts of fewer than three lines, after wrapping,
    are left alone, and blank lines don't count.  Rows that repeat both doc_id
    and text are one document.  The column ``n_lines_removed`` is added, or
    replaced if there is one already.
    """
    columns = [c for c in documents.columns if c.lower() != "n_lines_removed"]
    gone = repeated_lines(documents).select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), "gone")
    gone = gone.withColumnRenamed("gone", "_gone")
    joined = documents.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc"))
                            & (F.xxhash64("text") == F.col("_version")), "left")
    left = F.get(F.transform(F.array(_pieces(F.col("text"))), lambda p: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(p) - 1), F.col("_gone")), lambda i: F.get(p, i)), "")), F.lit(0))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left)
    return joined.withColumn("text", text).select(*columns, F.coalesce(F.size("_gone"), F.lit(0)).alias(
        "n_lines_removed"))


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have too."""
    return without_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
