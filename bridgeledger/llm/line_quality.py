"""Quality rules from the frequency of lines across the documents of a host.

Navigation bars, notices and other boilerplate are lines that many documents of one host share.
Each document's lines are normalised and hashed, the distinct documents per (host, line) are
counted, lines above the limits are removed, and documents that mostly consisted of such lines are
rejected.  Everything runs as DataFrame functions.

Two cases keep text from being lost.  Exact copies of a document count once, so that copying a page
does not turn its prose into boilerplate.  And the first document (smallest id) that carries a
frequent line keeps it, so that one copy of every line survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgeledger.llm.storage import stored

SPACE = r"[ \t\n\x0B\f\r]"
SYMBOL = r"[#*$%&|<>]"

#: A line is boilerplate if at least so many distinct documents of its host have it, however large the host ...
MIN_DOCUMENTS = 10
#: ... or, on a small host, at least this share of its distinct documents, and no fewer than LEAST_DOCUMENTS.
MIN_SHARE = 0.1
LEAST_DOCUMENTS = 3
#: Lines of fewer words meet by chance more often: their limits are SHORT_FACTOR times as high.
MIN_LINE_WORDS = 4
SHORT_FACTOR = 5
#: A document is depleted if boilerplate held more than this share of its words.
MAX_REMOVED_SHARE = 0.5


def words_of(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def repeated_words(words: Column, windows: Column, ordered: Column) -> Column:
    """Words inside 3-word windows that occur twice or more.

    ``windows`` are the hashes of all windows by position, ``ordered`` the same as sorted
    (hash, position) pairs, null when no hash repeats."""
    twins = F.filter(ordered, lambda x, k: (F.coalesce(F.get(ordered, k - 1)["h"] == x["h"], F.lit(False)))
                     | F.coalesce(F.get(ordered, k + 1)["h"] == x["h"], F.lit(False)))
    starts = F.sort_array(F.transform(twins, lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(starts, start, lambda a, i: F.struct(
        (i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n")), lambda a: a["n"])
    return F.coalesce(covered, F.lit(0)).cast("long")


def profile(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: word, symbol and repetition counts, and its hashed lines.

    A null text counts as empty, a null host as a host of its own."""
    raw = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                      F.xxhash64(F.col(host)).alias("host"))
    split = raw.select(
        "*", words_of(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \t\n\\x0B\f\r]")).alias("full_lines"))
    hashed = (split.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
              .select("*", F.when(F.size("words") >= 3, F.slice(F.transform(
                  "hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2))),
                  F.lit(1), F.size("words") - 2)).alias("windows")))
    ordered = hashed.select("*", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    plain = F.translate(F.lower("text"), "0123456789\t\r", "0000000000  ")
    line = F.transform(F.split(plain, "\n"), lambda x, i: F.struct(
        i.alias("at"), F.xxhash64("host", F.trim(x)).alias("line"), F.size(F.split(F.trim(x), " ")).alias("words"),
        x.rlike(r"\p{L}").alias("lettered")))
    return ordered.select(
        "doc_id", "host", F.xxhash64("text").alias("content"), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words"), F.col("windows"), F.col("ordered")).alias("n_repeat_words"),
        # Lines without a letter are brackets, rules and numbers, which belong to their text.
        F.transform(F.filter(line, lambda x: x["lettered"]), lambda x: x.dropFields("lettered")).alias("lines"))


def frequent_lines(profiles: DataFrame, min_documents: int = MIN_DOCUMENTS, min_share: float = MIN_SHARE) -> DataFrame:
    """(line, keeper): the lines above either limit, and the smallest document id that carries each.

    Counts are partial aggregates, so a line in a third of all documents is reduced in every task."""
    lines = profiles.select("host", "content", "doc_id", F.inline(F.array_distinct(F.transform(
        "lines", lambda x: F.struct(x["line"].alias("line"), F.when(x["words"] < MIN_LINE_WORDS, SHORT_FACTOR).otherwise(1).alias("factor"))))))
    counted = (lines.groupBy("host", "line", "factor", "content").agg(F.min("doc_id").alias("doc_id"))
               .groupBy("host", "line", "factor").agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
               .where(F.col("documents") >= min(LEAST_DOCUMENTS, min_documents) * F.col("factor")))
    hosts = (profiles.groupBy("host", "content").agg(F.count("*").alias("copies"))
             .groupBy("host").agg(F.count("*").alias("of")))
    return (counted.join(hosts, "host")
            .where((F.col("documents") >= min_documents * F.col("factor"))
                   | (F.col("documents") >= min_share * F.col("factor") * F.col("of")))
            .select("line", "keeper"))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
          min_documents: int = MIN_DOCUMENTS, min_share: float = MIN_SHARE,
          max_removed_share: float = MAX_REMOVED_SHARE) -> DataFrame:
    """Counts and verdict per document, one row for each row of ``docs``.

    Returns doc_id, the counts of :func:`profile`, base_failed (under 50 words, or over half of them in
    repeated 3-word windows), removed_lines (positions of the boilerplate lines, from 0), removed_words and
    kept.  Rows that share an id are judged separately; a row without an id is judged like any other.
    Other columns of ``docs`` are not read, whatever their names."""
    rows = stored(profile(docs, doc_id, text, host).withColumn("row", F.monotonically_increasing_id()), "lines")
    found = (rows.select("row", "doc_id", F.inline("lines")).join(frequent_lines(rows, min_documents, min_share), "line")
             .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy("row").agg(F.sum("words").alias("removed_words"), F.collect_list("at").alias("removed_lines")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    removed = F.coalesce("removed_words", F.lit(0).cast("long"))
    return (rows.drop("lines", "host", "content").join(found, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (removed <= max_removed_share * F.col("n_words"))).alias("kept"),
        removed.alias("removed_words"), F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines")))


def clean(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", **limits) -> DataFrame:
    """``docs`` without rejected documents and boilerplate lines, in its own columns.

    Verdicts are found again by id: rows that share an id go only if all of them are rejected and lose
    the lines that all of them lose; a row without an id stays as it is."""
    verdicts = (judge(docs, doc_id, text, host, **limits).where(F.col("doc_id").isNotNull())
                .groupBy("doc_id").agg(F.max("kept").alias("kept"), F.min("removed_lines").alias("removed_lines"))
                .where(~F.col("kept") | (F.size("removed_lines") > 0)))
    packed = docs.select(F.col(doc_id).alias("doc_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = packed.join(verdicts, "doc_id", "left").where(F.coalesce("kept", F.lit(True)))
    lines = F.filter(F.split(F.col("row")[text], "\n"), lambda x, i: ~F.array_contains("removed_lines", i))
    new_text = F.when(F.size("removed_lines") > 0, F.array_join(lines, "\n")).otherwise(F.col("row")[text])
    return joined.select(*[(new_text if c == text else F.col("row")[c]).alias(c) for c in docs.columns])
