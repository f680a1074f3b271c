"""Prefix encoding gives the ids of the tokenizers library, and texts come back unchanged."""

import os
import random
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from tillflow.llm import jobs
from tillflow.llm.prefix_bpe import decode, encode, load_encoder

FILE = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
# Snippets made up for the test: white space of all kinds, markers, rare and unassigned letters.
SNIPPETS = [
    "a", "b", " ", "  ", "\n", "\t", "'s", "'", "aaa", "<|endoftext|>", "<|end", "é", "ß", "漢", "1", "½", "²", "\x1c", "\x85",
    " ", "　", "😀", "\U000323b0", "՘", "the ", "ing", ".", "--", "\r\n", "A", "́",
]


def test_ids_match_the_library():
    library, encoder, dice = Tokenizer.from_file(FILE), load_encoder(FILE), random.Random(3)
    texts = ["".join(dice.choices(SNIPPETS, k=dice.randint(0, 12))) for _ in range(20_000)]
    texts += [char * 3000 for char in "a \n-1é"] + ["".join(dice.choices("abcdefgh", k=50_000)), "word by word " * 200_000]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_token_is_its_own_encoding():
    encoder = load_encoder(FILE)
    for token, number in encoder.vocabulary.items():
        pair = encoder.parts.get(number)
        assert pair is None or not encoder.fits(*pair[:2]), token


def test_round_trip_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a <|endoftext|> b", "x"), (3, "a <|endoftext|> b", "x"), (None, "né  漢", None), (4, "ab " * 700_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    back = decode(encode(docs, FILE), FILE).collect()
    assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(i), t or "") for i, t, _ in rows)
    assert encode(docs.where("false"), FILE).count() == 0


def test_job_counts_tokens_and_restores_texts(spark, small):
    library = Tokenizer.from_file(FILE)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in jobs.token_round_trip(spark, small).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
