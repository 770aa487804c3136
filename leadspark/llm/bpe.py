"""Byte-level byte-pair encoding as a streaming transducer, and its decoding.

A merge list has a sufficient lookahead: text further ahead than that can't change a token
any more. Bytes therefore pass through a window a little longer than the lookahead, tokens
leave it once they are stable, and a run of letters of any length takes constant memory.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode white space, which separates pieces.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

#: A piece always ends before a space with a visible character behind it, so a text falls
#: into chunks of visible characters first, and each chunk into pieces on its own.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: The split pattern of the byte-level vocabulary.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Chunks whose tokens a worker keeps at a time.
KEPT_CHUNKS = 250_000

#: Characters from which on a chunk isn't kept.
LONG_CHUNK = 64

#: Texts encoded or decoded at a time.
TEXTS = 128

#: In place of the rank of two tokens that don't merge.
NO_MERGE = np.iinfo(np.int64).max


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for every byte in the vocabulary file: itself if
    it is visible in Latin-1, else the next free one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _flat(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class BytePairs:
    """The merge list and vocabulary of one tokenizer file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        alphabet = byte_alphabet()
        to_bytes = lambda token: bytes(alphabet[c] for c in token)
        ids = {to_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_id = {i: b for b, i in ids.items()} | {i: text.encode() for text, i in self.special.items()}
        self.token_bytes = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(to_bytes(a), to_bytes(b)) for a, b in merges]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.lookahead = self._lookahead(merges)
        self.window = 2 * self.lookahead + 64
        self.specials = re.compile(f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True)))})") if self.special else None
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _lookahead(merges: list[tuple[bytes, bytes]]) -> int:
        """How far a difference in the text ahead can reach back, in bytes.

        Merges apply in the order of the list. One that needs a token behind the difference
        moves it back by its left token. Only a later merge can move it on, and its right
        token must start with that left token.
        """
        reach: dict[bytes, int] = {}
        for left, right in merges:
            behind = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
            reach[left] = max(reach.get(left, 0), len(left) + behind)
        return max(reach.values(), default=0)

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Tokens of every piece: in each, the earliest merge comes first, from left to right."""
        lengths = [len(p) for p in pieces]
        tokens = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            pair = (tokens[:-1] << 32) | tokens[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.full(len(tokens), NO_MERGE)
            rank[:-1] = np.where((self.pairs[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], NO_MERGE)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(tokens))))
            ready = best == NO_MERGE
            done.append((owner[ready], tokens[ready]))
            chosen = np.flatnonzero((rank == best) & ~ready)
            # In a run of one token, every second pair overlaps the one before it.
            runs = np.append(True, np.diff(chosen) > 1)[: len(chosen)]
            first = np.maximum.accumulate(np.where(runs, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - first) % 2 == 0]
            tokens[chosen] = self.merged[rank[chosen]]
            ready[chosen + 1] = True
            tokens, owner = tokens[~ready], owner[~ready]
        owner, tokens = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int), np.zeros(0, np.int64))
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(len(pieces) + 1)).tolist()
        tokens = tuple(tokens[order].tolist())
        return [tokens[a:b] for a, b in zip(cuts, cuts[1:])]

    def stream(self, data: bytes) -> Iterator[int]:
        """Tokens of one piece of any length, each as soon as it is stable."""
        start = 0
        while len(data) - start > self.window:
            end = start + self.window
            for token in self.merge([data[start:end]])[0]:
                after = start + len(self.token_bytes[token])
                if after > end - self.lookahead:
                    break
                yield token
                start = after
        yield from self.merge([data[start:]])[0]

    def _learn(self, chunks: set[str]) -> None:
        """Work out the tokens of new chunks: pieces within a window together, longer ones streamed."""
        split = [(chunk, [p.encode() for p in PIECE.findall(chunk)]) for chunk in chunks]
        short = iter(self.merge([p for _, pieces in split for p in pieces if len(p) <= self.window]))
        for chunk, pieces in split:
            self.known[chunk] = _flat(chain.from_iterable(next(short) if len(p) <= self.window else self.stream(p) for p in pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text, four bytes each; the strings of special tokens become those tokens."""
        parts = [self.specials.split(text) if self.specials else [text] for text in texts]
        chunked = [[[part] if i % 2 else CHUNK.findall(part) for i, part in enumerate(own)] for own in parts]
        new = set(chain.from_iterable(chain.from_iterable(chunked)))
        if missing := new - self.known.keys():
            if len(self.known) + len(missing) > KEPT_CHUNKS:
                self.known.clear()
                missing = new
            self._learn(missing)
        special, known = {text: _flat([i]) for text, i in self.special.items()}, self.known.__getitem__
        ids = [b"".join(chain.from_iterable([special[own[0]]] if i % 2 else map(known, own) for i, own in enumerate(text))) for text in chunked]
        for chunk in [c for c in missing if len(c) > LONG_CHUNK]:
            del self.known[chunk]
        return ids

    def decode(self, ids: list[int], block: int = 4096) -> Iterator[str]:
        """Text of token ids, block by block; a character split between tokens waits for its
        last byte, and bytes that form no character become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), block):
            yield decoder.decode(b"".join(map(self.token_bytes.__getitem__, ids[at : at + block])))
        yield decoder.decode(b"", True)


@lru_cache(maxsize=2)
def _pairs(content: str) -> BytePairs:
    return BytePairs(content)


def vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer file; ``path`` defaults to byte_bpe_50k.json in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time, so that only their lists are in memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def encode_texts(docs: DataFrame, content: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of token ids) for every row; null texts are empty.

    ``content`` is the tokenizer file, a few MB whatever the data, which goes to every executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _pairs(shared.value).encode
        for batch in _small(batches):
            found = encode(batch.column("text").to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, content: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add ``text_col``, the text of ``ids_col``; null ids are an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _pairs(shared.value).decode
        for batch in _small(batches):
            lists = batch.column(ids_col).fill_null([])
            cuts = lists.offsets.to_pylist()
            ids = lists.values.to_numpy(zero_copy_only=False)
            texts = pa.array(("".join(decode(ids[a:b].tolist())) for a, b in zip(cuts, cuts[1:])), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, text_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, `{text_col}` string")
