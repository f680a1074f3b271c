"""Mix sources to target weights by drawing whole blocks of documents.

1. Each source's target is its share by weight, bounded by ``most_repeats`` times
   its size; what a bounded source leaves over goes to the others by weight.
2. A hash deals each source's documents into blocks of about ``BLOCK_DOCUMENTS``.
   A source gives all its blocks as often as its target holds its size, and a
   further pass over its permuted blocks for the rest. Of the last block only as
   many documents are drawn as fit, long ones first, to come nearest to the target.
3. A splitting tree deals the blocks to output shards: every node halves its
   blocks, and multivariate hypergeometric draws say how many of each source go
   left. The leaves hold exact block quotas, filled with consecutive permuted
   blocks, so no block copy is drawn twice.

Everything is DataFrame expressions. Documents are read twice and never grouped;
block rows, one for some hundred documents, are all that is sorted per source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.settings import run_folder
from tillflow.sources.sinks import publish

BLOCK_DOCUMENTS = 512
WORD = r"[^\x20\x09-\x0D]+"


def _targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """Sources with their number in code point order (null last), target and block count."""
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy(F.col("bound") / F.col("weight"), "source_no")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    total = F.sum("source_size").over(everything) * share
    level = (F.col("total") - F.col("bounds_before")) / F.col("weight_left")
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("source_no", F.row_number().over(ordered) - 1)
        .withColumns({"weight": weight, "bound": F.col("source_size") * float(most_repeats), "total": total})
        .withColumns(
            {
                "bounds_before": F.sum("bound").over(by_need) - F.col("bound"),
                "weight_left": F.sum("weight").over(everything) - F.sum("weight").over(by_need) + F.col("weight"),
            }
        )
        .withColumn("level", F.when(level * F.col("weight") < F.col("bound"), level))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("bound", F.coalesce(F.col("level") * F.col("weight"), "bound")))
        .withColumn("whole_passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("n_blocks", F.ceil(F.col("documents") / BLOCK_DOCUMENTS))
        .select("source", "source_no", "source_size", "target", "whole_passes", "n_blocks")
    )


def _log_factorial(n: Column) -> Column:
    """ln n!, exact to double precision: Stirling's series above 20."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(x * (2 * math.pi)) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.greatest(F.lit(0), F.least(n, F.lit(20))).cast("int")))).otherwise(series)


def _hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` blocks out of ``total`` are among ``marked``: inverse of the distribution at ``uniform``."""
    share = marked / F.greatest(total, F.lit(1))
    mean = drawn * share
    # Twelve standard deviations leave out less than a double can show.
    reach = 12 * F.sqrt(F.greatest(mean * (1 - share), F.lit(0.0))) + 2
    low = F.greatest(F.lit(0), drawn - (total - marked), F.floor(mean - reach)).cast("long")
    high = F.least(marked, drawn, F.ceil(mean + reach)).cast("long")
    ways = lambda n, k: _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    start = F.struct(F.lit(0.0).alias("below"), low.alias("value"))

    def step(state: Column, k: Column) -> Column:
        below = state["below"] + F.exp(ways(marked, k) + ways(total - marked, drawn - k) - ways(total, drawn))
        return F.struct(below.alias("below"), F.when(below < uniform, k + 1).otherwise(state["value"]).alias("value"))

    return F.least(F.aggregate(F.sequence(low, high), start, step, lambda s: s["value"]), high)


def _quotas(given_blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """Blocks of each source for each of 2**levels shards: source_no, shard, quota."""
    given = F.array_sort(F.collect_list(F.struct("source_no", "given")))
    nodes = given_blocks.agg(F.transform(given, lambda s: s["given"]).alias("quotas")).withColumn("shard", F.lit(0))
    for level in range(levels):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
        start = F.struct(
            total.alias("total"), F.floor((total + F.col("shard") % 2) / 2).cast("long").alias("drawn"),
            F.array().cast("array<long>").alias("left"),
        )

        def draw(state: Column, marked: Column) -> Column:
            bits = F.xxhash64(F.lit(seed), F.lit(level), F.col("shard"), F.size(state["left"]))
            uniform = F.shiftrightunsigned(bits, 11) / float(1 << 53)
            taken = _hypergeometric(state["total"], marked, state["drawn"], uniform)
            return F.struct(
                (state["total"] - marked).alias("total"), (state["drawn"] - taken).alias("drawn"),
                F.concat(state["left"], F.array(taken)).alias("left"),
            )

        left = F.aggregate("quotas", start, draw, lambda s: s["left"])
        right = F.zip_with("quotas", "left", lambda a, b: a - b)
        children = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("quotas")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), right.alias("quotas")),
        )
        nodes = nodes.withColumn("left", left).select(F.explode(children).alias("node")).select("node.*")
    return nodes.select("shard", F.posexplode("quotas").alias("source_no", "quota"))


def _with_blocks(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows (source, draw) with what ``sources`` knows of theirs and their block."""
    joined = rows.join(sources.withColumnRenamed("source", "known"), F.col("source").eqNullSafe(F.col("known")))
    return joined.withColumn("block", F.pmod("draw", "n_blocks")).drop("known")


def _block_shares(sizes: DataFrame, sources: DataFrame, shard_words: int, seed: int, folder: str) -> DataFrame:
    """For each block that the mix draws: source_no, block, shards (one for each copy)
    and, where a source's target ends inside the block, the draws that its last copy keeps."""
    of_source = Window.partitionBy("source_no")
    permuted = of_source.orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    keyed = _with_blocks(sizes, sources)
    budget = F.col("target") - F.col("whole_passes") * F.col("source_size") - F.col("before")
    blocks = publish(
        keyed.groupBy("source_no", "block")
        .agg(F.sum("size").alias("words"), *[F.first(c).alias(c) for c in ("target", "whole_passes", "source_size")])
        .withColumn("place", F.row_number().over(permuted) - 1)
        .withColumn("filled", F.count("*").over(of_source))
        .withColumn("before", F.sum("words").over(permuted) - F.col("words"))
        .withColumn("budget", budget)
        .withColumn("copies", (F.col("whole_passes") + (F.col("budget") > 0).cast("int")).cast("long")),
        f"{folder}/blocks",
    )
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    levels = math.ceil(math.log2(max(1.0, total / shard_words)))
    by_shard = of_source.orderBy("shard")
    quotas = (
        _quotas(blocks.groupBy("source_no").agg(F.sum("copies").alias("given")), levels, seed)
        .withColumn("end", F.sum("quota").over(by_shard))
        .where("quota > 0")
        .select("source_no", "shard", F.explode(F.sequence(F.col("end") - F.col("quota"), F.col("end") - 1)).alias("turn"))
    )
    shards = (
        blocks.where("copies > 0")
        .select("source_no", "block", "filled", "place", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
        .withColumn("turn", F.col("copy") * F.col("filled") + F.col("place"))
        .join(quotas, ["source_no", "turn"])
        .groupBy("source_no", "block")
        .agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("shards"))
        .withColumn("shards", F.transform("shards", lambda s: s["shard"]))
    )
    filled = F.aggregate(
        "units",
        F.struct(F.col("budget").alias("budget"), F.array().cast("array<long>").alias("draws")),
        lambda a, u: F.when(
            u["size"] <= a["budget"],
            F.struct((a["budget"] - u["size"]).alias("budget"), F.concat(a["draws"], F.array(u["draw"])).alias("draws")),
        ).otherwise(a),
    )
    # The shortest document left out comes too if the target is then nearer.
    next_one = F.array_min(F.filter("units", lambda u: ~F.array_contains("filled.draws", u["draw"])))
    nearer = F.coalesce(next_one["size"] < 2 * F.col("filled.budget"), F.lit(False))
    kept = F.when(nearer, F.concat("filled.draws", F.array(next_one["draw"]))).otherwise(F.col("filled.draws"))
    split = blocks.where("budget > 0 and budget < words").select("source_no", "block", "budget")
    last = (
        keyed.select("source_no", "block", "draw", "size")
        .join(F.broadcast(split), ["source_no", "block"])  # one block of each source
        .groupBy("source_no", "block", "budget", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("source_no", "block", "budget")
        .agg(F.sort_array(F.collect_list(F.struct("size", "draw")), asc=False).alias("units"))
        .withColumn("filled", filled)
        .select("source_no", "block", kept.alias("last_draws"))
    )
    return publish(shards.join(last, ["source_no", "block"], "left"), f"{folder}/shares")


def _draw(docs: DataFrame, seed: int) -> DataFrame:
    """A random number of each document that only depends on the document."""
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def _shares(
    docs: DataFrame, rows: DataFrame | None, weights: tuple[float, ...], share: float, most_repeats: float,
    shard_words: int, seed: int,
) -> DataFrame:
    """``rows`` (source, draw, ...), or each document's size row, with target and the shards of its copies."""
    folder = run_folder(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long")
    sizes = publish(
        docs.select("doc_id", docs["source"].cast("string").alias("source"), _draw(docs, seed).alias("draw"), size.alias("size")),
        f"{folder}/sizes",
    )
    sources = publish(_targets(sizes, weights, share, most_repeats), f"{folder}/sources")
    shares = _block_shares(sizes, sources, shard_words, seed, folder)
    shards, last = F.coalesce("shards", F.array().cast("array<long>")), F.col("last_draws")
    cut = last.isNotNull() & ~F.array_contains(last, F.col("draw"))
    return (
        _with_blocks(sizes if rows is None else rows, sources)
        .join(shares, ["source_no", "block"], "left")
        .withColumn("shards", F.when(cut, F.slice(shards, 1, F.greatest(F.size(shards) - 1, F.lit(0)))).otherwise(shards))
    )


def document_shares(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2,
    shard_words: int = 1 << 24, seed: int = 17,
) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, text, source).

    ``weights`` repeat over the sources in code point order, null last; the mix holds
    ``share`` times all words. Returns doc_id, size (words), source_size, target (words
    of the source in the mix), taken (words, repeats counted) and shards (of each
    copy). Null text has size 0; a null source is a source; equal rows are treated
    alike; no rows give no rows. The same rows and seed give the same mix.
    """
    taken = F.col("size") * F.size("shards")
    rows = _shares(docs, None, weights, share, most_repeats, shard_words, seed)
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "shards")


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2,
    shard_words: int = 1 << 24, seed: int = 17,
) -> DataFrame:
    """The mixed documents themselves: rows of ``docs`` with all their columns, each as
    often as :func:`document_shares` says, brought together by shard and shuffled there."""
    rows = docs.select(docs["source"].cast("string").alias("source"), _draw(docs, seed).alias("draw"), F.struct("*").alias("doc"))
    shares = _shares(docs, rows, weights, share, most_repeats, shard_words, seed)
    return (
        shares.select("doc", "draw", F.posexplode("shards").alias("copy", "shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "draw", "copy"))
        .select("doc.*")
    )
