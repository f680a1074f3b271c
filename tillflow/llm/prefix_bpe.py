"""Byte-level BPE ids by dynamic programming over prefixes, and texts back from ids.

Every prefix of a piece of text has exactly one last token. The tokens that end at a
position come from an automaton of the whole vocabulary; the right one is the one that
fits the last token of the prefix before it, that is, no merge would ever have joined the
two across their border. The time is linear in the text, however long a piece is, and the
ids are those of the merge rules applied one by one.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillflow.llm.words import map_texts

# The split of byte-level BPE: contractions, then letters, digits and other signs, each with
# one space before them, then white space.
FINE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Its borders at white space alone: every piece of COARSE is whole pieces of FINE.
COARSE = re.compile(r" ?\S+|\s+(?!\S)|\s+")
NEVER = 1 << 60
CACHED_PAIRS = 500_000
# Stands for the token before the first one; any token fits it.
START = 0xFFFFF
CACHED_PIECES, CACHED_LENGTH, CHUNK = 250_000, 64, 1_000_000


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable bytes for
    themselves, all others for the characters from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


class Pieces(dict):
    """Ids of the pieces met lately, as bytes; a new piece is encoded when first asked for.

    Pieces asked for since the last change of generation are held here, those of the
    generation before in ``older``; anything older is forgotten.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece) or self.encode(piece)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = found
        return found


class Fitting(dict):
    """Whether two tokens fit, by the number (left << 20 | right), tested when first asked for."""

    def __init__(self, fits):
        super().__init__()
        self.fits = fits

    def __missing__(self, pair: int) -> bool:
        if len(self) >= CACHED_PAIRS:
            self.clear()
        left = pair >> 20
        found = self[pair] = left == START or self.fits(left, pair & 0xFFFFF)
        return found


class Characters(dict):
    """Whether the tokenizer's own split takes a character for another kind than ``FINE`` and
    ``COARSE`` do. That happens where the two know different versions of Unicode."""

    def __init__(self, splitter):
        super().__init__()
        self.splitter = splitter

    def __missing__(self, char: str) -> bool:
        probe = f"a{char}a1{char}1!{char}! {char} "
        own = [piece for part in COARSE.findall(probe) for piece in FINE.findall(part)]
        theirs = [probe[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(probe)]
        self[char] = own != theirs
        return self[char]


class PrefixEncoder:
    """Vocabulary, merges and added tokens of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        letters = {letter: chr(byte) for byte, letter in enumerate(byte_letters())}
        plain = str.maketrans(letters)
        # Tokens are held with one character for each byte, the one of the same number.
        vocabulary = {token.translate(plain): number for token, number in held["model"]["vocab"].items()}
        added = held["added_tokens"]
        self.vocabulary = vocabulary
        self.size = [0] * (max(vocabulary.values()) + 1)
        self.code = [number.to_bytes(4, "little") for number in range(len(self.size))]
        self.automaton = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            self.size[number] = len(token)
            self.automaton.add_word(token, number)
        self.automaton.make_automaton()
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(held["model"]["merges"]):
            left, right = (part.translate(plain) for part in (merge if isinstance(merge, list) else merge.split(" ")))
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.parts[vocabulary[left + right]] = (*pair, rank)
        self.bytes_of = {number: token.encode("latin-1") for token, number in vocabulary.items()}
        self.bytes_of |= {token["id"]: token["content"].encode() for token in added}
        self.added = {token["content"]: token["id"].to_bytes(4, "little") for token in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.strange = Characters(self.splitter)
        self.fitting = Fitting(self.fits)
        self.words = Pieces(self.piece_ids)
        self.pieces = Pieces(self.coarse_ids)

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that lay at one end of ``token`` while it grew, each with the rank of the merge that took it."""
        found = [(token, NEVER)]
        while token in self.parts:
            token, rank = self.parts[token][side], self.parts[token][2]
            found.append((token, rank))
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether the merge rules leave ``right`` after ``left`` as they are.

        They don't if some merge joins a token at the end of ``left`` with one at the start of
        ``right`` while both are still there. Of equal merges the one further left comes first.
        """
        starts = self.edge(right, 0)
        for a, a_gone in self.edge(left, 1):
            for b, b_gone in starts:
                rank = self.rank.get((a, b), NEVER)
                if rank < a_gone and rank <= b_gone and rank != NEVER:
                    return False
        return True

    def piece_ids(self, piece: str) -> bytes:
        """Ids of one piece of the split, as little-endian 32-bit numbers."""
        letters = piece.encode().decode("latin-1")
        whole = self.vocabulary.get(letters)
        if whole is not None:
            return self.code[whole]
        size, fitting = self.size, self.fitting
        # The last token of the prefix that ends with each letter; the entry after them, which
        # -1 also reaches, stands for the empty prefix.
        last = [None] * len(letters) + [START]
        for end, token in self.automaton.iter(letters):
            if last[end] is None and fitting[last[end - size[token]] << 20 | token]:
                last[end] = token
        found, at = [], len(letters) - 1
        while at >= 0:
            found.append(self.code[last[at]])
            at -= size[last[at]]
        return b"".join(reversed(found))

    def coarse_ids(self, piece: str) -> bytes:
        """Ids of one piece between white space."""
        if piece.isalpha() or piece[1:].isalpha() and piece[0] == " ":
            return self.words[piece]
        return b"".join(map(self.words.__getitem__, FINE.findall(piece)))

    def text_ids(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        if any(map(self.strange.__getitem__, set(text))):
            return b"".join(
                self.piece_ids(text[start:end]) for _, (start, end) in self.splitter.pre_tokenize_str(text)
            )
        found, at = [], 0
        while at < len(text):
            # A space between two other characters always starts a piece, so texts are cut there.
            cut = regex.search(r"(?<=\S) (?=\S)", text, pos=at + CHUNK) if len(text) - at > CHUNK else None
            end = cut.start() if cut else len(text)
            found.append(b"".join(map(self.pieces.__getitem__, COARSE.findall(text, at, end))))
            at = end
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit numbers; added tokens in it keep their own ids."""
        if self.added_pattern is None or not self.added_pattern.search(text):
            return self.text_ids(text)
        return b"".join(self.added.get(part) or self.text_ids(part) for part in self.added_pattern.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> PrefixEncoder:
    """The encoder of a tokenizer file, built once a process."""
    return PrefixEncoder(path)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id and ids, little-endian 32-bit binary.

    A null or empty text has no ids. Repeated rows stay; other columns are ignored; no rows
    give no rows. The tokenizer file must lie at the same path on every executor.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = load_encoder(tokenizer_file)
        ids = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), "text", run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per row of ``encoded`` (doc_id, ids): doc_id, ids and the text that the ids stand for.

    Null ids give an empty text.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = load_encoder(tokenizer_file)
        texts = [encoder.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
        columns = [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_texts(encoded.select("doc_id", "ids"), "ids", run, f"doc_id {kind}, ids binary, text string")
