import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


def _expected():
    return Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=80))
def test_ids_equal_the_published_tokenizer(text):
    got = packing.load_tokenizer(FOLDER).encode(text, allowed_special="all")
    assert got == _TOKENIZER.encode(text, add_special_tokens=False).ids


_TOKENIZER = _expected()


def test_pieces_join_to_the_document(spark):
    # Invented texts: empty, null, blank, repeated, with an end marker, and long.
    texts = ["", None, " \n\t", "one two", "one two", "a <|endoftext|> b", "über Größe " * 2000]
    rows = [(i if i != 4 else None, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = packing.pack(docs, FOLDER, longest=64).collect()
    assert len({r.sequence_id for r in got}) == len(got)
    for doc_id, text, _ in rows:
        mine = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in mine]).tolist()
        assert ids == _TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length <= 64 and r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length for r in mine)
        assert [r.start for r in mine] == np.cumsum([0] + [r.length for r in mine])[:-1].tolist()
        assert {r.doc_tokens for r in mine} == {len(ids)} and {r.offset for r in mine} == {0}


def test_sequences_of_one_length_lie_together(spark):
    # Invented texts of many lengths; most sequences have the longest.
    docs = spark.createDataFrame([(i, "one two " * (i % 150)) for i in range(600)], "doc_id long, text string")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        got = packing.pack(docs, FOLDER, longest=64).select("length", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set(name, before)
    for part in {r.part for r in got}:
        mine = [r.length for r in got if r.part == part]
        assert mine == sorted(mine)
    assert len({r.part for r in got if r.length == 64}) > 1


def test_very_long_white_space():
    for text in (" " * 1_200_000 + "a", "x" + "\n" * 1_000_001 + "y"):
        assert packing.encode_text(text, FOLDER).tolist() == _TOKENIZER.encode(text, add_special_tokens=False).ids


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), FOLDER).count() == 0
