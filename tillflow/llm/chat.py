"""Turn logged conversations into chat training texts.

A chat log often holds a conversation several times, each snapshot longer than the
last. A rolling hash stands for every beginning of a conversation; one whose whole
hash is a beginning of a longer conversation is dropped before any text is rendered.

Turns are handled in blocks of consecutive turn numbers, so that a conversation of
any length is spread over many tasks and gives several texts of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.settings import run_folder
from tillflow.sources.sinks import publish

BLOCK_TURNS = 256
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with two hashes (x, y) and the number of their block."""
    role, text = F.lower(F.trim(F.coalesce("role", F.lit("user")))), F.coalesce("text", F.lit(""))
    x = F.xxhash64(role, text)
    last = F.lit(1 << 62) + F.shiftrightunsigned(x, 3)
    turn = F.coalesce(F.col("turn").cast("long"), last)
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.floor(turn / BLOCK_TURNS).alias("block"),
        F.struct(turn.alias("turn"), x.alias("x"), F.xxhash64(F.lit(1), text, role).alias("y")).alias("key"),
        role.alias("role"), text.alias("text"),
    )


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row for each block of turns: conv_id, block, before (turns of earlier blocks),
    n_turns (of the conversation) and the rolling hashes (xs, ys) after each of its turns.

    A turn's hash covers its place, role and text. The exclusive or of all hashes so far
    stands for that beginning of the conversation, so blocks are hashed apart and joined.
    """
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    joined = lambda hashes: F.aggregate(hashes, zero, lambda a, h: a.bitwiseXOR(h))

    def hashed(name: str) -> Column:
        return F.transform("keys", lambda key, i: F.xxhash64(F.col("before") + i, key[name]))

    def rolled(name: str) -> Column:
        start = F.array(F.coalesce(F.bit_xor(joined(F.col(name))).over(earlier), zero))
        steps = F.aggregate(name, start, lambda seen, h: F.concat(seen, F.array(F.element_at(seen, -1).bitwiseXOR(h))))
        return F.slice(steps, 2, F.size(name))

    return (
        turns.groupBy("conv_id", "block")
        .agg(F.array_sort(F.collect_set("key")).alias("keys"))
        .withColumn("before", F.coalesce(F.sum(F.size("keys")).over(earlier), zero))
        .withColumn("n_turns", F.sum(F.size("keys")).over(conversation))
        .withColumns({"xs": hashed("x"), "ys": hashed("y")})
        .select("conv_id", "block", "before", "n_turns", rolled("xs").alias("xs"), rolled("ys").alias("ys"))
    )


def _maximal(blocks: DataFrame) -> DataFrame:
    """conv_id of conversations that no longer one begins with; of equal ones the smallest id."""
    whole = (
        blocks.where(F.col("before") + F.size("xs") == F.col("n_turns"))
        .groupBy(F.col("n_turns").alias("place"), F.element_at("xs", -1).alias("x"), F.element_at("ys", -1).alias("y"))
        .agg(F.min("conv_id").alias("conv_id"))
    )
    partial = (
        blocks.select("before", "n_turns", F.posexplode(F.arrays_zip("xs", "ys")))
        .select((F.col("before") + F.col("pos") + 1).alias("place"), "n_turns", F.col("col.xs").alias("x"), F.col("col.ys").alias("y"))
        .where("place < n_turns").drop("n_turns").distinct()
    )
    return whole.join(partial, ["place", "x", "y"], "left_anti").select("conv_id")


def render(conversations: DataFrame) -> DataFrame:
    """Chat texts of the maximal conversations of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, part (from 0, one for each block of turns), n_turns (of the whole
    conversation) and text, each turn as ``<|im_start|>role``, a line break, its text and
    ``<|im_end|>``. A marker inside a text is broken up so that it can't pass for one.

    Rows without conv_id belong to no conversation and are left out. Exactly repeated
    rows count once; different rows of one turn number all stay, in the order of their
    hashes. A turn without a number comes after all others, in a part of its own; a null
    role is ``user``, a null text empty. No rows give no rows; other columns are ignored.
    """
    turns = _turns(conversations)
    blocks = publish(_beginnings(turns), f"{run_folder(conversations.sparkSession, 'chat')}/beginnings")
    in_order = Window.partitionBy("conv_id").orderBy("block")
    parts = (
        blocks.select("conv_id", "block", "n_turns")
        .join(_maximal(blocks), "conv_id")
        .withColumn("part", F.row_number().over(in_order) - 1)
    )
    safe = F.replace(F.replace("text", F.lit(OPEN), F.lit("<| im_start|>")), F.lit(CLOSE), F.lit("<| im_end|>"))
    line = F.concat(F.lit(OPEN), "role", F.lit("\n"), safe, F.lit(CLOSE + "\n"))
    return (
        turns.select("conv_id", "block", F.struct("key", line.alias("line")).alias("entry"))
        .join(parts, ["conv_id", "block"])
        .groupBy("conv_id", "block", "part", "n_turns")
        .agg(F.array_sort(F.collect_set("entry")).alias("entries"))
        .select("conv_id", "part", "n_turns", F.array_join(F.transform("entries", lambda e: e["line"]), "").alias("text"))
    )
