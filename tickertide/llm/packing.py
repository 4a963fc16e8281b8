"""Pack tokenized documents into training sequences of one length with little padding.

Harmonic packing: a piece of a document belongs to the class of how many such pieces fit
into a sequence, one half, one third and so on, and a sequence takes exactly that many
pieces of its class. No search for space is needed, so every task packs its own documents.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

CAPACITY = 2048
END_ID = 1
# Smallest class (so many pieces to a sequence), and the share of its place that a piece may leave empty.
MOST_PIECES = 256
SPARE = 0.02

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Tokens of the vocabulary that no merging makes: the string is this id wherever it stands.
ADDED_TOKENS = {"<|endoftext|>": 50256}
# How the vocabulary's texts are split before merging: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""


def load_encoder(folder: str) -> Callable[[str], list[int]]:
    """A function from text to ids by the byte-level vocabulary of 50,257 ids in ``folder``.

    The fast encoder splits texts by a pattern whose search gives up on very long runs, such as a
    million spaces. Such a text is encoded by the slower library, which gives the same ids.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)
    complete = cache(lambda: Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE)))

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special=set(ADDED_TOKENS))
        except ValueError:
            return complete().encode(text, add_special_tokens=False).ids

    return encode


def cut(length: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths for a document: full sequences, then pieces that nearly fill their class's place."""
    pieces, rest = [capacity] * (length // capacity), length % capacity
    while rest:
        fit = capacity // rest
        place = capacity // fit
        if fit >= MOST_PIECES or place - rest <= SPARE * place:
            return [*pieces, rest]
        pieces.append(capacity // (fit + 1))
        rest -= pieces[-1]
    return pieces


class _Sequences:
    """The sequences that one task fills. A piece is (document id, start, tokens, tokens of the document)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, tokens, total in pieces:
            yield doc_id, start, len(tokens), tokens.tobytes(), total, self.next_id, offset
            offset += len(tokens)
        self.next_id += 1

    def add(self, doc_id, tokens: np.ndarray) -> Iterator[tuple]:
        start = 0
        for length in cut(len(tokens), self.capacity):
            count = min(self.capacity // length, MOST_PIECES)
            pieces = self.open.setdefault(count, [])
            pieces.append((doc_id, start, tokens[start:start + length].copy(), len(tokens)))
            start += length
            if len(pieces) == count:
                yield from self.close(self.open.pop(count))

    def finish(self) -> Iterator[tuple]:
        """Chain what is left in unfilled classes and cut it at each sequence's end: one is padded at most."""
        row, room = [], self.capacity
        for doc_id, start, tokens, total in (p for pieces in self.open.values() for p in pieces):
            while len(tokens) >= room:
                yield from self.close([*row, (doc_id, start, tokens[:room], total)])
                start, tokens, row, room = start + room, tokens[room:], [], self.capacity
            if len(tokens):
                row.append((doc_id, start, tokens, total))
                room -= len(tokens)
        if row:
            yield from self.close(row)


def pack_documents(docs: DataFrame, tokenizer_folder: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Tokenize and pack all documents; one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Each document is its
    tokens and ``end_id``; a null or empty text is ``end_id`` alone, and a string of
    ``ADDED_TOKENS`` in the text is its one id. The result has ``doc_id``, ``start`` (tokens of the
    document before the piece), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Repeated rows are packed as
    often as they are there. Ids follow from a task's number and its rows, so a task that is
    run again gives the same. ``tokenizer_folder`` must exist on every executor.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(tokenizer_folder)
        sequences = _Sequences(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            rows = [row for doc_id, text in zip(batch["doc_id"].array, batch["text"])
                    for row in sequences.add(doc_id, np.array([*encode(text or ""), end_id], "<u4"))]
            yield pd.DataFrame(rows, columns=columns)
        yield pd.DataFrame(list(sequences.finish()), columns=columns)

    return docs.select("doc_id", "text").mapInPandas(
        pack, f"doc_id {doc_type}, start long, length long, tokens binary, doc_tokens long, "
              "sequence_id long, offset long")
