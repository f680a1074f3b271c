"""Cut tokenized documents into training sequences of power-of-two length.

Every document is split by the binary digits of its token count: as many longest
pieces as fit, then one piece for each set bit of the rest. A piece is a training
sequence of its own, so no sequence crosses documents and none needs padding.
Within a partition, sequences of one length lie together, so that they batch without
padding; a frequent length is dealt over all partitions.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.words import map_texts

RANKS_FILE, FULL_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
# Public split pattern and end marker of this vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKER, MARKER_ID = "<|endoftext|>", 50256


@lru_cache(maxsize=2)
def load_tokenizer(folder: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose ranks lie in ``folder``, loaded once a process."""
    with open(f"{folder}/{RANKS_FILE}", "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={MARKER: MARKER_ID}
    )


@lru_cache(maxsize=2)
def load_full_tokenizer(folder: str) -> Tokenizer:
    """The same vocabulary in the library that takes any text, at a fifth of the speed."""
    return Tokenizer.from_file(f"{folder}/{FULL_FILE}")


def encode_text(text: str, folder: str) -> np.ndarray:
    """Ids of ``text``. The fast library refuses runs of white space of some hundred
    thousand characters; such a text goes through the other one."""
    try:
        return load_tokenizer(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(load_full_tokenizer(folder).encode(text, add_special_tokens=False).ids, np.uint32)


def tokenize(docs: DataFrame, tokenizer_folder: str, end_id: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, its ids and ``end_id`` as little-endian 32-bit binary, and the columns ``keep``."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        end = np.array([end_id], "<u4").tobytes()
        ids = [
            encode_text(text or "", tokenizer_folder).astype("<u4").tobytes() + end
            for text in batch.column("text").to_pylist()
        ]
        columns = [batch.column("doc_id"), pa.array(ids, pa.binary()), *[batch.column(c) for c in keep]]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", *keep])

    read = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    schema = read.select("doc_id", F.lit(b"").alias("ids"), *keep).schema
    return map_texts(read, "text", encode, schema)


def pack(
    docs: DataFrame, tokenizer_folder: str, longest: int = 1024, end_id: int = 0, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Training sequences of every document of ``docs`` (doc_id, text).

    One row per sequence: doc_id, start (ids of the document before it), length (a
    power of two up to ``longest``), ids (little-endian 32-bit binary), doc_tokens,
    sequence_id (unique) and offset (always 0). A null or empty text is the end id
    alone; repeated documents are cut each for itself; no rows give no rows. The columns ``keep``
    of ``docs`` follow, others are ignored. Every partition holds its rows by length, then by
    ``keep``, then by a hash.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    tokens = F.col("doc_tokens")
    rest = tokens % longest
    full = F.transform(
        F.sequence(F.lit(1), F.greatest(F.floor(tokens / longest), F.lit(1))),
        lambda n: F.struct(((n - 1) * longest).cast("long").alias("start"), F.lit(longest).cast("long").alias("length")),
    )
    digits = F.array(*[F.lit(longest >> k).cast("long") for k in range(1, longest.bit_length())])
    last = F.transform(
        F.filter(digits, lambda p: rest.bitwiseAND(p) != 0),
        lambda p: F.struct((tokens - tokens % (p * 2)).cast("long").alias("start"), p.alias("length")),
    )
    cuts = F.concat(F.when(tokens >= longest, full).otherwise(F.slice(full, 1, 0)), last)
    pieces = F.transform(
        cuts,
        lambda c: F.struct(
            c["start"].alias("start"),
            c["length"].alias("length"),
            F.substring(F.col("ids"), (c["start"] * 4 + 1).cast("int"), (c["length"] * 4).cast("int")).alias("ids"),
        ),
    )
    sequences = (
        tokenize(docs, tokenizer_folder, end_id, keep)
        .withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long"))
        .select("doc_id", "doc_tokens", F.explode(pieces).alias("piece"), *keep)
        .select(
            "doc_id",
            "piece.start",
            "piece.length",
            "piece.ids",
            "doc_tokens",
            F.monotonically_increasing_id().alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
            *keep,
        )
    )
    place = F.xxhash64("sequence_id")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sequences.repartition("length", F.pmod(place, F.lit(parts))).sortWithinPartitions("length", *keep, place)
