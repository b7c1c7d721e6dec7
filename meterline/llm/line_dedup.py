"""Removing lines that repeat across a corpus, in runs of three.

Every three consecutive lines with a visible character form a window; windows
overlap. A window that occurs more than once keeps its first occurrence, by
document id and then by position; lines covered by later ones are removed, with
the blank lines between them. A text with only one or two such lines is one window.

Everything runs in Spark's own expressions. The texts are read twice and joined
once; only hashes and positions are grouped.

Null texts stay null and empty ones empty. Rows that repeat an id count as the
same document, and documents with a null id keep their lines. Columns other than
the id and the text are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 3


def windows(documents: DataFrame) -> DataFrame:
    """(doc_id, from_line, to_line, h1, h2) for every window of (doc_id, text) rows."""
    numbered = F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(i.alias("i"), F.xxhash64(line).alias("h"), line.rlike("[^\\x20\\x09-\\x0D]").alias("worded")))
    lines = documents.select("doc_id", F.filter(numbered, lambda x: x["worded"]).alias("lines")).where(F.size("lines") > 0)
    last = F.greatest(F.size("lines") - LINES, F.lit(0))
    runs = lines.select("doc_id", "lines", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    run = runs.select("doc_id", F.slice("lines", F.col("k") + 1, F.lit(LINES)).alias("run"))
    return run.select("doc_id", F.col("run")[0]["i"].alias("from_line"), F.element_at("run", -1)["i"].alias("to_line"),
                      F.xxhash64("run.h").alias("h1"), F.hash("run.h").alias("h2"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, spans): the maximal runs of lines that later occurrences cover."""
    found = windows(documents)
    at = F.struct("doc_id", "from_line")
    repeated = (found.groupBy("h1", "h2").agg(F.min(at).alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    later = found.join(repeated, ["h1", "h2"]).where(at > F.col("first")).select("doc_id", "from_line", "to_line").distinct()
    within = Window.partitionBy("doc_id").orderBy("from_line")
    opens = F.coalesce(F.col("from_line") > F.max("to_line").over(within.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(True))
    merged = (later.withColumn("opens", opens.cast("int"))
              .withColumn("span", F.sum("opens").over(within.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("doc_id", "span").agg(F.min("from_line").alias("from_line"), F.max("to_line").alias("to_line")))
    return merged.groupBy("doc_id").agg(F.collect_list(F.struct("from_line", "to_line")).alias("spans"))


def _applied(documents: DataFrame, key: str, text: str) -> DataFrame:
    """The documents as columns c0, c1 ..., the text without repeated lines, then n_lines and n_removed."""
    names = documents.columns
    plain = documents.toDF(*[f"c{i}" for i in range(len(names))])  # no clash with columns added here
    own_key, own_text = f"c{names.index(key)}", f"c{names.index(text)}"
    spans = repeated_spans(plain.select(F.col(own_key).alias("doc_id"), F.col(own_text).alias("text")))
    lines = F.split(own_text, "\n", -1)
    kept = F.filter(lines, lambda line, i: ~F.exists("spans", lambda s: i.between(s["from_line"], s["to_line"])))
    removed = F.aggregate("spans", F.lit(0), lambda n, s: n + s["to_line"] - s["from_line"] + 1)
    short = F.when(F.col("spans").isNull(), F.col(own_text)).otherwise(F.array_join(kept, "\n"))
    return (plain.join(spans, F.col(own_key) == F.col("doc_id"), "left")
            .select(*[short.alias(c) if c == own_text else c for c in plain.columns],
                    F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(removed, F.lit(0)).alias("n_removed")))


def dedup_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, text without the repeated lines, n_lines, n_removed."""
    return _applied(documents.select(key, text), key, text).toDF("doc_id", "text", "n_lines", "n_removed")


def keep_new_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with their own columns, less the repeated lines and the documents that consist of them."""
    rows = _applied(documents, key, text)
    left = F.col(f"c{documents.columns.index(text)}").rlike("[^\\x20\\x09-\\x0D]")
    return rows.where((F.col("n_removed") == 0) | left).drop("n_lines", "n_removed").toDF(*documents.columns)
