"""Mixing the sources of a corpus by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all
sources equal) and 1 (as they are) and normalised. The exponent is searched by
repeated bracketing: the one nearest to 1 with the wanted entropy, or the one
nearest to 0 that repeats no source more often than allowed.

A source's documents are then dealt into blocks. Each epoch takes the blocks in
an order of its own, and the documents of a block likewise, until the source's
part of the token budget is used up; the document that reaches it is the last.

Documents without tokens take no part. A null source is a source of its own.
Rows of one source that repeat an id, null included, count as one document. An
empty table gives no rows. Further columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.components import settle

BLOCK_TOKENS = 1_000_000
_STEPS = 16


def word_count(text: str = "text") -> Column:
    return F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+"))


def source_sizes(tokens: DataFrame) -> DataFrame:
    """(source, size, share) of (source, n_tokens) rows."""
    sizes = tokens.groupBy("source").agg(F.sum("n_tokens").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    return sizes.withColumn("share", F.col("size") / total)


def figures(sizes: DataFrame, exponents: list[float], budget: float | None) -> list[dict]:
    """Entropy, token budget and largest number of epochs at each exponent, in one aggregate.

    Without a budget, it is the least one in which every source is used whole.
    """
    def power(x: float) -> Column:
        return F.pow("share", F.lit(x))

    parts = [F.struct(F.sum(power(x)).alias("z"), F.sum(power(x) * F.log("share")).alias("zlog"),
                      F.max(power(1 - x)).alias("most"), F.max(power(x - 1)).alias("repeat")) for x in exponents]
    found = sizes.agg(F.sum("size").alias("total"), *[p.alias(f"p{i}") for i, p in enumerate(parts)]).first()
    out = []
    for i, x in enumerate(exponents):
        p = found[f"p{i}"]
        tokens = budget or found["total"] * p["z"] * p["most"]
        out.append({"exponent": x, "z": p["z"], "budget": tokens, "entropy": math.log(p["z"]) - x * p["zlog"] / p["z"],
                    "epochs": tokens / found["total"] / p["z"] * p["repeat"]})
    return out


def find_exponent(sizes: DataFrame, budget: float | None = None, entropy: float | None = None,
                  epochs: float | None = None) -> dict:
    """The figures at the exponent that meets the target; entropy is a share of the largest possible."""
    if (entropy is None) == (epochs is None):
        raise ValueError("give either an entropy or a number of epochs")
    low, high = 0.0, 1.0
    wanted = entropy and entropy * math.log(max(sizes.count(), 1))

    def enough(x: dict) -> bool:
        return x["entropy"] <= wanted + 1e-12 if epochs is None else x["epochs"] <= epochs + 1e-12

    for _ in range(6):
        tried = figures(sizes, [low + (high - low) * k / _STEPS for k in range(_STEPS + 1)], budget)
        at = next((k for k, x in enumerate(tried) if enough(x)), _STEPS)
        low, high = tried[max(at - 1, 0)]["exponent"], tried[at]["exponent"]
        if low == high:
            break
    return tried[at]


def mixture(documents: DataFrame, n_tokens: Column, budget: float | None = None, entropy: float | None = None,
            epochs: float | None = None, key: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """One row for each time a document is used: doc_id, source, n_tokens, epoch, position.

    position, from 0 to 1, is how much of its source's part comes before; rows
    in its order hold the sources in their weights all along.
    """
    tokens = settle(documents.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), n_tokens.cast("long").alias("n_tokens"))
                    .groupBy("doc_id", "source").agg(F.sum("n_tokens").alias("n_tokens")).where("n_tokens > 0"))
    sizes = settle(source_sizes(tokens))
    if not sizes.take(1):
        return tokens.select("*", F.lit(0).alias("epoch"), F.lit(0.0).alias("position"))
    chosen = find_exponent(sizes, budget, entropy, epochs)
    part = F.round(F.pow("share", F.lit(chosen["exponent"])) / chosen["z"] * chosen["budget"])
    plan = sizes.select(F.col("source").alias("of"), "size", part.alias("part"), F.ceil(F.col("size") / BLOCK_TOKENS).alias("n_blocks"))

    # Blocks are dealt out and ordered on their sums alone.
    n_epochs = F.greatest(F.ceil(F.col("part") / F.col("size")), F.lit(1))
    used = (tokens.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "n_blocks"))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), (n_epochs - 1).cast("int"))))
            .drop("of", "n_blocks"))
    blocks = used.groupBy("source", "epoch", "block").agg(F.sum("n_tokens").alias("block_tokens"), F.first("size").alias("size"))
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "block"), "block")
    before = F.col("epoch") * F.col("size") + F.sum("block_tokens").over(order) - F.col("block_tokens")
    placed = blocks.select(F.col("source").alias("of"), F.col("epoch").alias("in_epoch"), F.col("block").alias("in_block"), before.alias("before"))
    inside = Window.partitionBy("source", "epoch", "block").orderBy(F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    joined = (used.withColumn("inside", F.sum("n_tokens").over(inside) - F.col("n_tokens"))
              .join(placed, F.col("source").eqNullSafe(F.col("of")) & (F.col("epoch") == F.col("in_epoch")) & (F.col("block") == F.col("in_block"))))
    start = F.col("before") + F.col("inside")
    return joined.where(start < F.col("part")).select("doc_id", "source", "n_tokens", "epoch", (start / F.col("part")).alias("position"))


def mixed(documents: DataFrame, n_tokens: Column, key: str = "doc_id", source: str = "source", **target) -> DataFrame:
    """The documents, each as often as the mixture uses it, with their own columns."""
    uses = mixture(documents, n_tokens, key=key, source=source, **target).select(F.col("doc_id").alias("used_id"), F.col("source").alias("used_source"))
    same = documents[key].eqNullSafe(uses["used_id"]) & documents[source].eqNullSafe(uses["used_source"])
    return documents.join(uses, same).select(*[documents[c] for c in documents.columns])
