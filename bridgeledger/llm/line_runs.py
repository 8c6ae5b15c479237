"""Deletion of repeated runs of lines, found by a suffix array over the lines of all documents.

Every line is a letter (its hash), every document a string, and every line starts a suffix.  Prefix doubling
sorts the suffixes: ranks by the first line give ranks by two lines, those by four, and so on.  Suffixes of
equal rank share that many lines; they are an interval of the suffix array with that longest common
prefix.  A suffix that shares its prefix with no other is settled and leaves the computation.

A repeated run of MIN_WORDS words or more is covered by the shortest runs of so many words that start or end at one of
its lines.  Each of these is tested as a whole: two overlapping blocks of the largest power of two that fits
name its interval.  In an interval the first run, by document id and line, is the original, and the others are copies
of it that go.  So every deleted line is part of one earlier text of that length, and no such copy is missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeledger.llm.storage import stored

#: Shorter repeated runs stay: phrases, headings and greetings repeat in any text.
MIN_WORDS = 50


def suffixes(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, at, line, rank, starts, ends) for each line with a word: its document, its place among them and in
    the text, its hash, and the document's words before and up to it."""
    words = F.size(F.split(F.trim("line"), r"\s+"))
    lines = (docs.select(F.col(doc_id).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
             .where("doc is not null and trim(line) <> ''"))
    lines = lines.select("doc", F.col("line_no").alias("line"), F.xxhash64(F.trim("line")).alias("rank"), words.alias("words"))
    before = Window.partitionBy("doc").orderBy("line", "rank").rowsBetween(Window.unboundedPreceding, 0)
    return lines.select("doc", (F.count("*").over(before) - 1).alias("at"), "line", "rank",
                        (F.sum("words").over(before) - F.col("words")).alias("starts"), F.sum("words").over(before).alias("ends"))


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(doc, at, lines, first_line, last_line): from each line on and up to each line, the shortest run of ``min_words`` words."""
    place, none = F.struct("at", "line"), F.lit(None).cast("struct<at:long,line:int>")

    def nearest(key: str, wanted: str, order: str, pick) -> DataFrame:
        rows = (lines.select("doc", F.expr(key).alias("words"), place.alias("there"), none.alias("here"))
                .unionByName(lines.select("doc", F.expr(wanted).alias("words"), none.alias("there"), place.alias("here"))))
        return (rows.withColumn("there", pick("there").over(Window.partitionBy("doc").orderBy(getattr(F, order)("words"))))
                .where("here is not null and there is not null"))

    onwards = nearest("ends", f"starts + {min_words}", "desc", F.min).select("doc", F.col("here").alias("a"), F.col("there").alias("b"))
    back = nearest("starts", f"ends - {min_words}", "asc", F.max).select("doc", F.col("there").alias("a"), F.col("here").alias("b"))
    return onwards.unionByName(back).distinct().select(
        "doc", F.col("a.at").alias("at"), (F.col("b.at") - F.col("a.at") + 1).alias("lines"),
        F.col("a.line").alias("first_line"), F.col("b.line").alias("last_line"))


def ranked(found: DataFrame, keys: list[str], length: int) -> DataFrame:
    """(doc, at, rank): the suffixes that share their ``keys`` with others, ranked in the order of the keys.

    The counts are partial aggregates and the join is the only step that sees a frequent line's rows again;
    adaptive execution can split it, as the groups are stored."""
    groups = found.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    if length > 1:  # the first ranks are the hashes themselves, whose order is as good as any
        groups = groups.orderBy(*keys).withColumn("new_rank", F.monotonically_increasing_id())
    else:
        groups = groups.withColumn("new_rank", F.col("rank"))
    return stored(found.join(stored(groups, "ranks"), keys).select("doc", "at", F.col("new_rank").alias("rank")), "suffixes")


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, first_line, last_line): runs of lines to delete, counted from 0 in the document's text."""
    lines = stored(suffixes(docs, doc_id, text), "lines")
    spans = stored(shortest_runs(lines, min_words), "runs")
    current, length, runs = ranked(lines.select("doc", "at", "rank"), ["rank"], 1), 1, []
    while True:
        here = spans.where((F.col("lines") >= length) & (F.col("lines") < 2 * length))
        same = stored(here.join(current.withColumnRenamed("rank", "left"), ["doc", "at"]).withColumn("end", F.col("at") + F.col("lines"))
                      .join(current.select("doc", (F.col("at") + length).alias("end"), F.col("rank").alias("right")), ["doc", "end"]), "runs")
        interval = ["lines", "left", "right"]
        groups = stored(same.groupBy(*interval).agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"), "intervals")
        # A run that overlaps the original is no copy of it.
        runs.append(same.join(groups, interval).where("doc <> first.doc or at >= first.at + lines").select("doc", "first_line", "last_line"))
        if 2 * length > min_words:  # every line has a word, so no span has more lines
            break
        ahead = current.select("doc", (F.col("at") - length).alias("at"), F.col("rank").alias("next_rank"))
        length *= 2
        current = ranked(current.join(ahead, ["doc", "at"]), ["rank", "next_rank"], length)
        if current.isEmpty():
            break
    return reduce(DataFrame.unionByName, runs).distinct()


def delete_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` in its own columns, without later copies of repeated runs of ``min_words`` words or more.

    The copy in the document with the smallest id stays.  A document that consisted of copies keeps its row, with
    the lines that are left or an empty text.  Null texts and rows without an id stay as they are.  Rows that
    share an id count as one document, whose lines are read in the order of their places."""
    runs = (repeated_runs(docs, doc_id, text, min_words).groupBy("doc")
            .agg(F.collect_list(F.struct("first_line", "last_line")).alias("runs")))
    packed = docs.select(F.col(doc_id).alias("doc"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    left = F.filter(F.split(F.col("row")[text], "\n"), lambda x, i: ~F.exists(
        "runs", lambda r: (r["first_line"] <= i) & (i <= r["last_line"])))
    new_text = F.when(F.col("runs").isNull(), F.col("row")[text]).otherwise(F.array_join(left, "\n"))
    return (packed.join(runs, "doc", "left")
            .select(*[(new_text if c == text else F.col("row")[c]).alias(c) for c in docs.columns]))
