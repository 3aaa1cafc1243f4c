"""Byte-pair encoding and decoding of whole texts with a published tokenizer file.

A task splits a block of texts into words and encodes together those that it
has not met before: an index maps each mergeable pair to all its positions in
those words, the ranks present are applied in ascending order to every position
at once, and only the lists of pairs beside a merge change.  Texts are then
assembled from the encoded words, which are known by a 64-bit hash.

Token ids travel as packed little-endian unsigned 32-bit integers, the layout
of token files that training jobs read.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables
from ratewise.llm.words import mix, span_hashes

VOCABULARY_FILE = "byte_bpe_50k.json"
#: What may follow an apostrophe as a word of its own.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE = range(4)
#: Texts are encoded in blocks of about this many characters.
BLOCK_CHARS = 1 << 21
#: Distinct words a Python worker remembers before it starts afresh.
MAX_KNOWN_WORDS = 1_500_000
DEAD, EDGE = -2, -1


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point, by Unicode's properties."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, name in ((LETTER, "L"), (NUMBER, "N"), (SPACE, "White_Space")):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return kinds


def word_starts(chars: np.ndarray, part_starts: np.ndarray) -> np.ndarray:
    """Where words begin in code points; each part (a text or a piece of one) is split on its own.

    A word is a run of letters, of numbers or of other characters, with one
    blank before it if there is one; a contraction such as 's; or white space
    that belongs to no such word, its last character apart.
    """
    n = len(chars)
    kind = character_kinds()[chars]
    fresh = np.zeros(n + 1, bool)
    fresh[part_starts] = fresh[n] = True
    cut = fresh.copy()
    cut[1:n] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind == SPACE) & cut[1:] & ~fresh[1:])  # white space before a word of its part
    blank = last[chars[last] == 32]
    cut[last] = True
    cut[blank + 1] = False
    quote = np.flatnonzero((chars == 39) & cut[:-1] & cut[1:] & ~fresh[1:])
    for ending in CONTRACTIONS:
        at, end = quote, quote + 1 + len(ending)
        at, end = at[end <= n], end[end <= n]
        fits = np.ones(len(at), bool)
        for k, letter in enumerate(ending, 1):
            fits &= (chars[at + k] == ord(letter)) & ~fresh[at + k]
        cut[at[fits] + 1] = False
        cut[end[fits]] = True
    return np.flatnonzero(cut[:-1])


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` with these starts and lengths, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class BytePairEncoder:
    """Encoder and decoder for one byte-level vocabulary definition (JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        left, right, made = (np.array([vocab[f(m)] for m in merges], np.int64) for f in
                             (lambda m: m[0], lambda m: m[1], lambda m: m[0] + m[1]))
        self.left, self.right, self.made = left, right, made
        keys = left * self.size + right
        self.rank_of_key = np.argsort(keys)
        self.keys = np.append(keys[self.rank_of_key], self.size**2)
        self.rank_of_key = np.append(self.rank_of_key, -1)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        texts = [b""] * self.size
        for token, i in vocab.items():
            texts[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.specials.items():
            texts[i] = token.encode()
        self.token_lengths = np.array([len(t) for t in texts], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.place = self.starts = self.lengths = self.ids = np.zeros(0, np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or -1 where the vocabulary does not join it."""
        key = left * self.size + right
        key[(left < 0) | (right < 0)] = -1
        at = self.keys.searchsorted(key)
        return np.where(self.keys[at] == key, self.rank_of_key[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and how many each word has."""
        raw = [w.encode() for w in words]
        joined = np.frombuffer(b"\0".join([b"", *raw, b""]), np.uint8)
        edges = np.cumsum([0, *(len(w) + 1 for w in raw)])
        ids = self.byte_ids[joined]
        ids[edges] = EDGE
        before, after = np.arange(-1, len(ids) - 1), np.arange(1, len(ids) + 1)
        positions: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def index(at: np.ndarray) -> None:
            rank = self.ranks(ids[at], ids[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = rank.argsort()
            at, rank = at[order], rank[order]
            cuts = [0, *((rank[1:] != rank[:-1]).nonzero()[0] + 1).tolist(), len(at)]
            for r, begin, end in zip(rank[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if r not in positions:
                    positions[r] = []
                    heapq.heappush(waiting, r)
                positions[r].append(at[begin:end])

        index(np.arange(len(ids) - 1))
        while waiting:
            rank = heapq.heappop(waiting)
            at = np.concatenate(positions.pop(rank))
            at.sort()
            a, b = self.left[rank], self.right[rank]
            fits = (ids[at] == a) & (ids[after[at]] == b)
            fits[1:] &= at[1:] != at[:-1]
            at = at[fits]
            if a == b and len(at) > 1:  # of overlapping pairs, every second one from the left
                joins = after[at[:-1]] == at[1:]
                begins = np.concatenate([[True], ~joins])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            ids[at], ids[gone] = self.made[rank], DEAD
            after[at] = after[gone]
            before[after[at]] = at
            index(np.concatenate([before[at], at]))
        live = ids >= 0
        return ids[live], np.add.reduceat(live, edges[:-1]) if len(words) else np.zeros(0, np.int64)

    def lookup(self, chars: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The number under which each word is known; words not met before are encoded first."""
        hashes = span_hashes(mix(chars.astype(np.uint64) + np.uint64(1)), begins)
        distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            ends = np.append(begins[1:], len(chars))
            ids, lengths = self.encode_words([chars[begins[k]:ends[k]].tobytes().decode("utf-32-le") for k in first[new]])
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.place = np.insert(self.place, at[new], len(self.lengths) + np.arange(new.sum()))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        return self.place[np.searchsorted(self.hashes, distinct)][number]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of every text."""
        if len(self.hashes) > MAX_KNOWN_WORDS:
            self.forget()
        parts, owners, specials = [], [], []
        for row, text in enumerate(texts):
            pieces = self.special_pattern.split(text) if any(s in text for s in self.specials) else [text]
            for k, piece in enumerate(pieces):
                if piece:
                    parts.append(piece)
                    owners.append(row)
                    specials.append(self.specials[piece] if k % 2 else -1)
        chars = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        part_starts = np.cumsum([0, *map(len, parts)])[:-1].astype(np.int64)
        begins = word_starts(chars, part_starts)
        known = self.lookup(chars, begins)
        lengths = self.lengths[known]
        ids = gather(self.ids, self.starts[known], lengths).astype("<u4")
        first_id = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(begins, np.append(part_starts, len(chars)))]
        rows: list[list[np.ndarray]] = [[] for _ in texts]
        for row, special, a, b in zip(owners, specials, first_id[:-1], first_id[1:]):
            rows[row].append(ids[a:b] if special < 0 else np.array([special], "<u4"))
        return [r[0] if len(r) == 1 else np.concatenate([np.zeros(0, "<u4"), *r]) for r in rows]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        return gather(self.token_bytes, self.token_starts[ids], self.token_lengths[ids]).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(definition: str) -> BytePairEncoder:
    return BytePairEncoder(definition)


def text_blocks(texts: list[str | None]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode(docs: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """doc_id and the packed ``token_ids`` of every text; null counts as the empty text, which has no tokens.

    ``vocabulary`` is the path of the tokenizer file; it is read once and sent
    to the tasks.  With ``decoded``, the column ``decoded`` holds the text that
    the ids stand for.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        for batch in batches:
            row = 0
            for texts in text_blocks(batch.column(1).to_pylist()):
                ids = coder.encode(texts)
                columns = [batch.column(0).slice(row, len(texts)), pa.array([i.tobytes() for i in ids], pa.binary())]
                if decoded:
                    columns.append(pa.array([coder.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"][:len(columns)])
                row += len(texts)

    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return typed.mapInArrow(run, "doc_id long, token_ids binary" + ", decoded string" * decoded)


def n_tokens(column: str = "token_ids") -> F.Column:
    return (F.octet_length(column) / 4).cast("long")


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, for every document."""
    docs = tables.load(spark, tables_dir, "documents")
    coded = encode(docs, vocabulary or tables.vocabulary_path(VOCABULARY_FILE), decoded=True)
    return coded.select("doc_id", n_tokens().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
