"""Byte-pair encoding that reuses the chunks of text that documents share.

A rolling hash cuts each text where its content says so, hence copies of a passage are cut
alike wherever they stand. Chunks found in many documents are encoded once for the whole job
and handed to every task; any other chunk is encoded once by the task that meets it. The
tokens around each cut are then repaired: a window over the cut is encoded anew until its outer
tokens agree with those of both chunks. The ids equal those of the
tokenizer over the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cinesync.llm.arrow import short_batches, slices, utf8_lists, windows_hash

CHUNK_BYTES = 1024
DICTIONARY_BYTES = 16 << 20
CACHE_BYTES = 16 << 20
BATCH_BYTES = 1 << 20
# How a byte-level vocabulary splits text into words. Runs are matched without a way back, so
# that long ones need no stack; only white space before a word needs one.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
LONG_SPACE = re.compile(r"\s{50000}")
# A space before a character that is no white space always starts a new word of a byte-level
# vocabulary, so text can be cut there without changing a token.
WORD_START = re.compile(rb" (?=[!-~\xc3-\xdf\xe4-\xf4])")
MARGIN = 2


class Chunk(NamedTuple):
    """An encoded chunk: its ids, and the tokens and bytes that its joins may replace."""

    ids: bytes
    head: tuple[int, int, bytes] | None  # bytes and tokens before the head's agreement, and its ids
    tail: tuple[int, int, bytes] | None


class Vocabulary:
    """A tokenizer file as the tasks use it, kept by each Python worker for all its tasks."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = {token.content.encode(): number for number, token in special.items()}
        # Byte-level vocabularies write each byte as one printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        self.tokens = np.array([special[i].content.encode() if i in special else self.bytes_of(self.tokenizer.id_to_token(i) or "")
                                for i in range(self.tokenizer.get_vocab_size())], dtype=object)
        self.token_bytes = np.array([len(token) for token in self.tokens], dtype=np.int64)
        self.ranked = self.ranked_pairs(json.loads(tokenizer_json))

    def bytes_of(self, token: str) -> bytes:
        return bytes(self.byte_of[c] for c in token)

    def ranked_pairs(self, settings: dict):
        """A quicker encoder with the same ids, where the file is plain byte-level BPE with ids in the order of its merges."""
        import tiktoken

        split, model = settings["pre_tokenizer"] or {}, settings["model"]
        merged = [self.bytes_of("".join(m.split(" ") if isinstance(m, str) else m)) for m in model.get("merges", ())]
        ranks = {token: i for i, token in enumerate(self.tokens) if token and token not in self.special}
        numbers = [ranks.get(token) for token in merged]
        plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split["add_prefix_space"] and not settings["normalizer"] and not model.get("dropout")
                 and not model.get("ignore_merges") and None not in numbers and numbers == sorted(set(numbers))
                 and len(ranks) == len(merged) + 256)
        special = {content.decode(): number for content, number in self.special.items()}
        return tiktoken.Encoding("text", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special) if plain else None

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers; strings of special tokens become those tokens."""
        if self.ranked and not LONG_SPACE.search(text):
            return self.ranked.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def vocabulary(tokenizer_json: str) -> Vocabulary:
    return Vocabulary(tokenizer_json)


class ChunkEncoder:
    """Encodes texts by chunks with one tokenizer, keeping the chunks it has met."""

    def __init__(self, tokenizer_json: str, shared: dict[bytes, bytes] | None = None, chunk_bytes: int = CHUNK_BYTES):
        self.vocabulary = vocabulary(tokenizer_json)
        self.chunk_bytes = chunk_bytes
        self.special = self.vocabulary.special
        self.special_pattern = re.compile(b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or b"(?!)")
        self.token_bytes = self.vocabulary.token_bytes
        self.shared = {piece: self.chunk(piece, ids) for piece, ids in (shared or {}).items()}
        self.chunks: dict[bytes, Chunk] = {}
        self.joins: dict[bytes, bytes] = {}
        self.held = 0

    def encode_plain(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, encoded on its own, as little-endian unsigned 32-bit integers."""
        return [self.vocabulary.encode(piece.decode()) for piece in pieces]

    def chunk(self, piece: bytes, ids: bytes) -> Chunk:
        """Mark the words at both ends of an encoded chunk on which a join has to agree."""
        near = CHUNK_BYTES // 8
        starts = [m.start() for m in WORD_START.finditer(piece, 1, near)]
        ends = [m.start() for m in WORD_START.finditer(piece, max(near, len(piece) - near))]
        if min(len(starts), len(ends)) < MARGIN:
            return Chunk(ids, None, None)
        inner, outer, late, last = places = (starts[0], starts[MARGIN - 1], ends[-MARGIN], ends[-1])
        borders = np.cumsum(self.token_bytes[np.frombuffer(ids, dtype="<u4")])
        at = np.searchsorted(borders, places)
        if not np.array_equal(borders[at], places):
            return Chunk(ids, None, None)
        a, b, c, d = (at + 1).tolist()
        return Chunk(ids, (outer, b, ids[4 * a : 4 * b]), (late, c, ids[4 * c : 4 * d]))

    def cut(self, text: bytes) -> list[bytes]:
        """Cut ``text`` where the hash of the last bytes says so, never inside a character."""
        if len(text) < 2 * self.chunk_bytes:
            return [text]
        data = np.frombuffer(text, dtype=np.uint8)
        marks = np.flatnonzero(windows_hash(data, 16)[:-1] % np.uint32(self.chunk_bytes * 3 // 4) == 0) + 1
        pieces, start = [], 0
        for at in marks[data[marks] & 0xC0 != 0x80].tolist():
            if at - start >= self.chunk_bytes // 4 and len(text) - at >= self.chunk_bytes // 4:
                pieces.append(text[start:at])
                start = at
        return [*pieces, text[start:]]

    def segments(self, text: bytes) -> Iterator[tuple[bytes, int | None]]:
        """The stretches between special tokens, each with the id of the token after it."""
        start = 0
        for found in self.special_pattern.finditer(text):
            yield text[start : found.start()], self.special[found[0]]
            start = found.end()
        yield text[start:], None

    def learn(self, pieces: Iterable[bytes], known: dict, keep: Callable[[bytes, bytes], object]) -> None:
        new = list(dict.fromkeys(p for p in pieces if p not in known and p not in self.shared))
        for piece, ids in zip(new, self.encode_plain(new)):
            known[piece] = keep(piece, ids)
            self.held += len(piece) + 2 * len(ids) + 400

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each whole text, packed as little-endian unsigned 32-bit integers."""
        if self.held > CACHE_BYTES:
            self.chunks, self.joins, self.held = {}, {}, 0
        plans = [[(self.cut(part) if part else [], after) for part, after in self.segments(text)] for text in texts]
        self.learn((p for plan in plans for pieces, _ in plan for p in pieces), self.chunks, self.chunk)
        seams = [seam for plan in plans for pieces, _ in plan for seam in self.seams(pieces)]
        self.learn(seams, self.joins, lambda _, ids: ids)
        return [b"".join(self.joined(pieces) + (b"" if after is None else after.to_bytes(4, "little"))
                         for pieces, after in plan) for plan in plans]

    def known(self, piece: bytes) -> Chunk:
        return self.shared.get(piece) or self.chunks[piece]

    def seams(self, pieces: list[bytes]) -> list[bytes]:
        """The windows over the cuts between ``pieces``."""
        found = [self.known(p) for p in pieces]
        return [a[x.tail[0] :] + b[: y.head[0]] for a, b, x, y in zip(pieces, pieces[1:], found, found[1:])
                if x.tail and y.head]

    def joined(self, pieces: list[bytes]) -> bytes:
        """Join the ids of ``pieces``, taking those around each cut from a window that agrees with both sides.

        A stretch with a cut where no such window exists, for lack of words, is encoded as a whole.
        """
        out, start = [], 0
        for left, right in zip(pieces, pieces[1:]):
            first, second = self.known(left), self.known(right)
            window = self.joins[left[first.tail[0] :] + right[: second.head[0]]] if first.tail and second.head else b""
            if not window or not window.startswith(first.tail[2]) or not window.endswith(second.head[2]):
                return self.encode_plain([b"".join(pieces)])[0]
            out += (first.ids[start : 4 * first.tail[1]], window)
            start = 4 * second.head[1]
        return b"".join([*out, self.known(pieces[-1]).ids[start:]]) if pieces else b""


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file; it is small and travels to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def shared_chunks(docs: DataFrame, tokenizer_json: str, id_col: str, text_col: str, chunk_bytes: int,
                  dictionary_bytes: int) -> dict[bytes, bytes]:
    """Encode once the chunks that occur most often across documents.

    The result holds at most ``dictionary_bytes`` of text: chunks longer than four times the
    usual size stay out, and the number of chunks is bounded to match. Only hashes are shuffled.
    Chunks are looked up by the number of their document, so texts whose id is none give no chunks.
    """
    longest = 4 * chunk_bytes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkCutter(chunk_bytes)
        for batch in batches:
            seen: dict[int, list] = {}
            for doc, text in zip(batch.column(0).to_pylist(), utf8_lists(batch.column(1))):
                at = 0
                for piece in encoder.cut(text) if doc is not None and len(text) >= 2 * chunk_bytes else ():
                    if len(piece) <= longest:
                        key = xxhash.xxh3_64_intdigest(piece) - (1 << 63)
                        seen.setdefault(key, [0, doc, at, len(piece)])[0] += 1
                    at += len(piece)
            keys, rows = list(seen), list(seen.values())
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int64())} | {
                name: pa.array([r[i] for r in rows], pa.int64()) for i, name in enumerate(("n", "doc", "at", "size"))})

    keys = (docs.select(F.col(id_col).try_cast("long"), text_col)
            .mapInArrow(count, "key long, n long, doc long, at long, size long")
            .groupBy("key").agg(F.sum("n").alias("n"), F.min(F.struct("doc", "at", "size")).alias("place"))
            .where("n > 2").orderBy(F.desc(F.col("n") * F.col("place.size")), "key")
            .limit(dictionary_bytes // longest).select("place.*"))
    # The list is bounded by its limit, so it can meet the documents where they lie.
    spans = docs.select(F.col(id_col).try_cast("long").alias("doc"), F.encode(text_col, "UTF-8").alias("bytes")).join(
        F.broadcast(keys), "doc").select(F.expr("substring(bytes, cast(at + 1 as int), cast(size as int))").alias("piece"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or ChunkEncoder(tokenizer_json, chunk_bytes=chunk_bytes)
            pieces = [p for p in batch.column(0).to_pylist() if decodes(p)]
            yield pa.RecordBatch.from_pydict({"piece": pa.array(pieces, pa.binary()),
                                              "ids": pa.array(encoder.encode_plain(pieces), pa.binary())})

    return {bytes(r.piece): bytes(r.ids) for r in spans.distinct().mapInArrow(encode, "piece binary, ids binary").collect()}


def decodes(piece: bytes) -> bool:
    """Whether ``piece`` is whole UTF-8; a place taken from a repeated id may not be."""
    try:
        piece.decode()
    except UnicodeDecodeError:
        return False
    return True


class ChunkCutter:
    """The cutting rule alone, for tasks that need no tokenizer."""

    cut = ChunkEncoder.cut

    def __init__(self, chunk_bytes: int):
        self.chunk_bytes = chunk_bytes


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                     chunk_bytes: int = CHUNK_BYTES, dictionary_bytes: int = DICTIONARY_BYTES) -> DataFrame:
    """Encode every text whole; return the id column and ``ids``, packed little-endian 32-bit integers.

    One row comes back for every input row, also for repeated or null ids. A null or empty text
    has no ids. Other columns are not read, so their names cannot clash. Strings of special
    tokens inside a text become those tokens, as the tokenizer itself does.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    spark = docs.sparkSession
    short_batches(spark)
    shared = spark.sparkContext.broadcast(
        shared_chunks(docs, tokenizer_json, id_col, text_col, chunk_bytes, dictionary_bytes))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or ChunkEncoder(tokenizer_json, shared.value, chunk_bytes)
            texts = utf8_lists(batch.column(1))
            for part in slices([len(t) for t in texts], BATCH_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start : part.stop], pa.array(encoder.encode(texts[part]), pa.binary())],
                    names=[id_col, "ids"])
            pa.default_memory_pool().release_unused()  # else the worker keeps it for good

    source = docs.select(id_col, text_col)
    return source.mapInArrow(encode, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, ids binary")


def decode_ids(ids: Column, tokenizer_path: str) -> Column:
    """The text of packed ids, special tokens included; null gives an empty text."""
    table = vocabulary(read_tokenizer(tokenizer_path)).tokens

    @pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return pd.Series([b"".join(table[np.frombuffer(one or b"", dtype="<u4")].tolist()).decode("utf-8", "replace")
                          for one in packed], dtype=object)

    return decode(ids)
