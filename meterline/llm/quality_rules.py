"""Document quality rules: measure once, store failure bits, decide by policy.

Every document is measured in one pass over its text. Each rule is evaluated
once on the measurements and leaves one bit in `failures`. A policy is a named,
versioned set of rules; applying one, changing it or asking what a rule alone
rejects are bit operations on the ledger, never a new pass over the texts.

Null and empty texts measure 0 and fail `few_words`; a null key stays null.
Repeated rows are judged alike, each for itself, and an empty table gives an
empty one. Further columns of the documents are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meterline.llm.text_arrays import Texts, covered, mix, range_hashes, text_chunks

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 5

# Rule name -> what a document fails by. A rule's place is its bit: append only.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "long_words": "word_chars > 15 * n_words",
    "short_words": "word_chars < 2 * n_words",
}

# Policy version -> the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "2": tuple(RULES),
}


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose key occurs more than once, and those of them that aren't its first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    every = np.append(same, False) | np.insert(same, 0, False)
    return order[every[:len(order)]], order[1:][same]


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The measurements of each text.

    n_words; word_chars: code points within words; n_symbols; n_lines: lines
    with a word; n_dup_lines: those equal to an earlier one; n_repeat_words:
    words in five-word windows that occur twice or more in the text.
    """
    data, n = texts.data, len(texts.n_words)
    chars = np.zeros(256, bool)
    chars[[c for c in range(256) if c & 0xC0 != 0x80 and c != 0x20 and not 0x09 <= c <= 0x0D]] = True
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True

    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.union1d(breaks + 1, texts.offsets[:-1])
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - ((line_end > line_start) & (data[line_end - 1] == 0x0A))
    worded = np.searchsorted(texts.start, line_end) > np.searchsorted(texts.start, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    line_text = np.searchsorted(texts.offsets, line_start, side="right") - 1
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    _, again = _repeats(mix(range_hashes(texts.values, line_start, line_end) ^ salt[line_text]))

    start, windows = texts.windows(REPEAT_WIDTH)
    found, _ = _repeats(mix(windows ^ salt[texts.text_of_word[start]]))
    repeated = covered(start[found], REPEAT_WIDTH, len(texts.start))
    return {
        "n_words": texts.n_words,
        "word_chars": texts.sums(chars[data]),
        "n_symbols": texts.sums(symbols[data]),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_dup_lines": np.bincount(line_text[again], minlength=n),
        "n_repeat_words": np.bincount(texts.text_of_word[repeated], minlength=n),
    }


def measured(documents: DataFrame, text: str) -> DataFrame:
    """The documents with a column for each measurement after their own."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, text):
            found = measure(texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(found[name], pa.int64()) for name in MEASURES)],
                                             names=[*batch.schema.names, *MEASURES])

    return documents.mapInArrow(run, StructType(documents.schema.fields + [StructField(name, LongType()) for name in MEASURES]))


def failure_bits() -> Column:
    """One bit for each rule that a measured document fails."""
    return sum((F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0)).cast("long")


def policy_mask(version: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def rejected(version: str, failures: str = "failures") -> Column:
    """Whether the policy rejects a document, by its failure bits."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(version))) != 0


def ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the measurements and the failure bits."""
    rows = measured(documents.select(F.col(key), F.col(text).alias("text")), "text")
    return rows.select(key, *MEASURES, failure_bits().alias("failures"))


def ablation(rows: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: documents failing it, and those that no other rule of the policy rejects."""
    mask = policy_mask(version)
    names = list(RULES)
    sets = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[version]]))
    return (sets.select("bits", "n", rules.alias("r"))
            .groupBy("r.rule").agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                                   F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))


def keep_passing(documents: DataFrame, version: str = "2", text: str = "text") -> DataFrame:
    """The documents that a policy accepts, with their own columns only."""
    names = documents.columns
    plain = documents.toDF(*[f"c{i}" for i in range(len(names))])  # no clash with the measurements
    rows = measured(plain, f"c{names.index(text)}").withColumn("failures", failure_bits())
    return rows.where(~rejected(version)).select(*plain.columns).toDF(*names)
