"""Scoring texts with prediction by partial matching over bytes.

A text is its lower-case words, each followed by a space, and an end mark. The
model is a trie of byte contexts up to `ORDER` long with counts of what followed
them in the training documents. Shorter contexts count a follower once for each
longer context that it was new to, as an encoder that learns on the way does. A
byte that a context has not seen costs an escape to the next shorter one, in
which the followers already ruled out are excluded. How likely an escape is gets
estimated from all contexts with similar counts. The last step gives all remaining
bytes an equal chance.

The trie is never in one place. Its levels are tables, and the cost of every
distinct run of ORDER + 1 bytes is computed by joins. Documents are scored in
groups of about 32 MB of text; each group gets the costs of its own runs.

The unigram baseline gives each word, and the end, (c + 1) / (N + V + 1).

Null and blank texts consist of the end. Repeated rows are scored, and learnt
from, each for itself. Other columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.text_arrays import Texts, text_chunks
from meterline.session import work_root

ORDER = 5
GROUP_BYTES = 32 << 20
OUTPUT_ROWS = 1 << 18
END_WORD = 0
_LN10 = float(np.log(10))


def stored(df: DataFrame) -> DataFrame:
    """The rows, written to the session's shared folder and read again."""
    path = f"{work_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def byte_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ORDER bytes before it as one integer, and where each text's begin."""
    data = texts.data.tobytes()
    offsets = texts.offsets.tolist()
    parts = [b" ".join([*data[a:b].lower().split(), b""]) + b"\0" for a, b in zip(offsets, offsets[1:])]
    start = b"\0" * ORDER
    joined = np.frombuffer(start + start.join(parts), np.uint8)
    runs = np.zeros(len(joined) - ORDER, np.int64)
    for back in range(ORDER + 1):
        runs |= joined[ORDER - back:len(joined) - back].astype(np.int64) << (8 * back)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    inside = np.ones(len(runs), bool)
    ends = np.cumsum(sizes + ORDER) - ORDER
    for back in range(ORDER):
        inside[ends[:-1] + back] = False
    return runs[inside], np.cumsum(sizes) - sizes


def word_keys(texts: Texts) -> np.ndarray:
    return texts.word_hashes.view(np.int64)


def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts, of parts that are sorted themselves."""
    keys, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")  # merges the sorted parts
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, kind, key, n): a group's distinct words and byte runs with their counts in training documents."""
    found: dict[str, list] = {"word": [(np.zeros(0, np.int64),) * 2], "run": [(np.zeros(0, np.int64),) * 2]}
    ends, part = 0, None
    for batch, texts in text_chunks(batches, fold_case=True):
        part = batch.column("part")[0]
        train = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        ends += int(train.sum())
        runs, first = byte_runs(texts)
        sizes = np.diff(np.append(first, len(runs)))
        for kind, keys, learnt in (("word", word_keys(texts), train[texts.text_of_word]), ("run", runs, np.repeat(train, sizes))):
            others = np.unique(keys[~learnt])
            found[kind] += [np.unique(keys[learnt], return_counts=True), (others, np.zeros(len(others), np.int64))]
            # Chunks are merged once they hold as much as what was merged before.
            if sum(len(k) for k, _ in found[kind][1:]) >= len(found[kind][0][0]):
                found[kind] = [added(found[kind])]
    found["word"].append((np.array([END_WORD]), np.array([ends])))
    for kind in list(found):
        keys, n = added(found.pop(kind))
        for at in range(0, len(keys), OUTPUT_ROWS):
            some = keys[at:at + OUTPUT_ROWS]
            yield pa.RecordBatch.from_pydict({"part": pa.repeat(part, len(some)), "kind": pa.repeat(kind, len(some)), "key": some, "n": n[at:at + OUTPUT_ROWS]})


def context_table(followers: DataFrame, length: int) -> DataFrame:
    """(context, total, kinds, next_gone_n, escape) of (run, n, short_n) rows, a row for each byte seen after a context.

    escape: how likely a new byte is. Leaving out one occurrence at a time shows
    how often it was new to contexts with about as many counts and distinct bytes
    and as many letters of the current word.
    """
    letters = F.coalesce(*(F.when(F.shiftright("context", 8 * back).bitwiseAND(F.lit(255)) == ord(" "), back) for back in range(length)), F.lit(length))
    contexts = stored(followers.groupBy(F.shiftright("run", 8).alias("context")).agg(
        F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("short_n").alias("next_gone_n"), F.count_if(F.col("n") == 1).alias("once"))
        .withColumn("letters", letters))

    def alike(total: Column, kinds: Column) -> list[Column]:
        return [F.floor(2 * F.log2(x)).alias(name) for x, name in ((total, "total_class"), (kinds, "kinds_class"))]

    total, kinds, once = F.col("total"), F.col("kinds"), F.col("once")
    left_out = F.inline(F.array(F.struct((total - 1).alias("total"), (kinds - 1).alias("kinds"), once.alias("new"), once.alias("cases")),
                                F.struct((total - 1).alias("total"), kinds.alias("kinds"), F.lit(0).cast("long").alias("new"), (total - once).alias("cases"))))
    # At most 126 classes of totals times 17 of distinct bytes times ORDER + 1, so this table is always small.
    escapes = (contexts.where("total > 1").select("letters", left_out).where("cases > 0").groupBy("letters", *alike(total, kinds))
               .agg(((F.sum("new") + 1) / (F.sum("cases") + 2)).alias("escape")))
    return (contexts.withColumns(dict(zip(("total_class", "kinds_class"), alike(total, kinds))))
            .join(F.broadcast(escapes), ["letters", "total_class", "kinds_class"], "left")
            .select("context", "total", "kinds", "next_gone_n", F.coalesce("escape", kinds / (kinds + total)).alias("escape")))


def run_costs(runs: DataFrame) -> DataFrame:
    """(key, value): the natural logarithm of each run's last byte's probability after the others.

    runs: (key, n), n being 0 for runs that only held-out documents have. Only
    those need the shorter contexts.
    """
    def low(column: str, k: int) -> Column:
        return F.col(column).bitwiseAND(F.lit((1 << 8 * k) - 1))

    seen = {ORDER: runs.where("n > 0").select(F.col("key").alias("run"), "n")}
    for k in range(ORDER - 1, -1, -1):
        seen[k] = stored(seen[k + 1].groupBy(low("run", k + 1).alias("run")).agg(F.count("*").alias("n")))
    out = runs.where("n = 0").select("key", F.lit(0.0).alias("cost"), F.lit(False).alias("found"), F.lit(0).cast("long").alias("gone_n"), F.lit(0).cast("long").alias("kinds"))
    for k in range(ORDER, -1, -1):
        if k:
            # What the followers of this context count in the next shorter one, where they are excluded.
            below = seen[k - 1].select(F.col("run").alias("short"), F.col("n").alias("short_n"))
            followers = seen[k].join(below, low("run", k) == F.col("short"))
        else:
            followers = seen[k].withColumn("short_n", F.lit(0).cast("long"))
        contexts = context_table(followers, k)
        if k == ORDER:
            known = (seen[k].join(contexts, F.shiftright("run", 8) == F.col("context"))
                     .select(F.col("run").alias("key"), F.log((1 - F.col("escape")) * F.col("n") / F.col("total")).alias("value")))
        out = (out.drop("kinds").join(seen[k].select("run", "n"), low("key", k + 1) == F.col("run"), "left")
               .join(contexts, F.shiftright(low("key", k + 1), 8) == F.col("context"), "left"))
        stay = (1 - F.col("escape")) / F.col("total")
        # What is excluded leaves its share to the other bytes and the escape.
        left = F.col("escape") + stay * (F.col("total") - F.col("gone_n"))
        step = F.when(F.col("found") | F.col("context").isNull(), 0.0).otherwise(F.log(F.coalesce(stay * F.col("n"), "escape") / left))
        out = out.select("key", (F.col("cost") + step).alias("cost"), (F.col("found") | F.col("n").isNotNull()).alias("found"),
                         F.coalesce("next_gone_n", "gone_n").alias("gone_n"), F.coalesce("kinds", F.lit(0)).alias("kinds"))
    unseen = F.when(F.col("found"), F.col("cost")).otherwise(F.col("cost") - F.log(256 - F.col("kinds")))
    return known.unionAll(out.select("key", unseen.alias("value")))


def _scores(total: int, distinct: int):
    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        kind = pc.equal(known.column("kind"), "word").to_numpy()
        keys, values = known.column("key").to_numpy(), known.column("value").to_numpy()
        tables = {}
        for name, own in (("word", kind), ("run", ~kind)):
            order = np.argsort(keys[own])
            tables[name] = keys[own][order], values[own][order]

        def look_up(name: str, wanted: np.ndarray) -> np.ndarray:
            distinct_keys, at = np.unique(wanted, return_inverse=True)
            return tables[name][1][np.searchsorted(tables[name][0], distinct_keys)][at]

        ends = look_up("word", np.array([END_WORD]))[0]
        out = []
        for batch, chunk in text_chunks(texts.to_batches(), fold_case=True):
            counts = look_up("word", word_keys(chunk)) if len(chunk.start) else np.zeros(0)
            base = np.bincount(chunk.text_of_word, weights=np.log10(counts + 1), minlength=len(batch)) + np.log10(ends + 1)
            n_tokens = chunk.n_words + 1
            runs, first = byte_runs(chunk)
            out.append(pa.table({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": pa.array(n_tokens, pa.int64()),
                "n_known": pa.array(np.bincount(chunk.text_of_word, weights=counts > 0, minlength=len(batch)).astype(np.int64) + int(ends > 0)),
                "train_tokens": pa.array(np.full(len(batch), total), pa.int64()),
                "base_score": base - n_tokens * np.log10(total + distinct + 1),
                "score": np.add.reduceat(look_up("run", runs), first) / _LN10}))
        return pa.concat_tables(out) if out else None

    return run


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score(documents: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its score, the log10 probability of its text; held-out ones aren't learnt from.

    Also n_tokens (words and the end), n_known (those in training documents),
    train_tokens, and base_score, the baseline's log10 probability.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), held_out.alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(size // GROUP_BYTES + 1)))
    found = stored(rows.groupBy("part").applyInArrow(features, "part long, kind string, key long, n long"))
    counts = stored(found.groupBy("kind", "key").agg(F.sum("n").alias("n")))
    words, runs = (counts.where(F.col("kind") == kind).drop("kind") for kind in ("word", "run"))
    total, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    values = stored(words.select(F.lit("word").alias("kind"), "key", F.col("n").cast("double").alias("value"))
                    .unionAll(run_costs(runs).select(F.lit("run").alias("kind"), "key", "value")))
    known = found.select("part", "kind", "key").join(values, ["kind", "key"])
    return rows.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(_scores(total, distinct), SCORES)
