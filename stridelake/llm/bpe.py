"""Byte-pair encoding of texts with a tokenization automaton.

A sequence of tokens is a correct encoding exactly if the automaton built from the
merges accepts it.  Construction starts with one state and a loop for every byte.
Merge number ``i``, of ``u`` and ``v``, adds a gadget: the state after ``u`` is forked,
the fork has no arc ``v`` (an unmerged pair must not occur), and the merged token gets an
arc from each state that has an arc ``u`` to the state after ``v``.  All arcs of one
token lead to the same state, so a state is named by the token before it, and an arc
is looked up by undoing gadgets from the newest to the oldest (``has_arc``).

Every beginning of a word has exactly one accepted encoding.  So a word is read byte by
byte through a transition table over the tokens' strings, whose states know the longest
token that ends there.  Then it is settled from its end: of the tokens that end at a place,
longest first, the one is taken that has an arc from the state reached where it begins.  Arcs and
encoded words are worked out when a text first needs them and kept in tables of bounded size,
which never changes a result.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.words import batches_of_bytes
from stridelake.session import ship_package

#: How byte-level tokenizers split a text into words before merging.
WORD = (
    r"'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}+|\p{N}+|[^\p{White_Space}\p{L}\p{N}]+)"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_TABLE_LIMIT = 600_000
_WORD_LIMIT = 150_000


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if it is a
    visible Latin-1 character, else the next free code point from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    """The automaton of one vocabulary; its size is bounded by the vocabulary's."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        to_byte = printable_bytes()
        self.special = special
        self.labels: dict[int, bytes] = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items()}
        self.labels |= {i: text.encode() for text, i in special.items()}
        self.born = {vocabulary[c]: -1 for c in to_byte if c in vocabulary}
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for number, (u, v) in enumerate(merges):
            self._add_gadget(number, vocabulary[u], vocabulary[v], vocabulary[u + v])
        self.next_node: dict[int, int] = {}
        self._link({self._spell(token): token for token in self.born})

    @classmethod
    def from_file(cls, path: str) -> MergeAutomaton:
        """Read a byte-level BPE tokenizer in the JSON format of the tokenizers library."""
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in described["model"]["merges"]]
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        vocabulary = {t: i for t, i in described["model"]["vocab"].items() if t not in special}
        return cls(vocabulary, merges, special)

    def _add_gadget(self, number: int, u: int, v: int, merged: int) -> None:
        if merged in self.born:
            raise ValueError(f"two merges make the token {merged}; the automaton needs one merge for each token")
        self.cut[u, v] = number
        self.born[merged], self.left[merged], self.right[merged] = number, u, v

    def _spell(self, token: int) -> int:
        node = 0
        for byte in self.labels[token]:
            node = self.next_node.setdefault(node << 8 | byte, len(self.next_node) + 1)
        return node

    def _link(self, token_at: dict[int, int]) -> None:
        """For every node, the one to go on from where it has no next byte (``fallback``, the longest
        proper suffix) and the longest token its string ends with; for every token, the next shorter."""
        nodes = len(self.next_node) + 1
        self.fallback, self.longest, depth = [0] * nodes, [-1] * nodes, [0] * nodes
        self.shorter: dict[int, int] = {}
        for key, node in self.next_node.items():
            depth[node] = depth[key >> 8] + 1
        for key, node in sorted(self.next_node.items(), key=lambda item: depth[item[1]]):
            if key >> 8:
                self.fallback[node] = self.step(self.fallback[key >> 8], key & 0xFF)
            self.longest[node] = self.longest[self.fallback[node]]
            if node in token_at:
                self.shorter[token_at[node]] = self.longest[node]
                self.longest[node] = token_at[node]

    def step(self, node: int, byte: int) -> int:
        """The node after one more byte."""
        while (after := self.next_node.get(node << 8 | byte)) is None and node:
            node = self.fallback[node]
        return after or 0

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self)

    def has_arc(self, before: int, token: int) -> bool:
        """Whether the state after ``before`` has an arc ``token``."""
        limit = 2 * len(self.born)  # only gadgets older than this count; odd: the one of that age too
        while True:
            if 2 * self.cut.get((before, token), limit) < limit:
                return False
            if self.born[token] >= self.born[before]:
                if self.born[token] < 0:
                    return True
                limit, token = 2 * self.born[token] + 1, self.left[token]
            else:
                limit, before = 2 * self.born[before], self.right[before]


class Encoder:
    """Encodes words by the table of arcs, and texts word by word.  A worker process keeps one."""

    def __init__(self, automaton: MergeAutomaton):
        self.automaton = automaton
        self.lengths = {token: len(label) for token, label in automaton.labels.items()}
        self.words = _Words(self)
        self.split = regex.compile(WORD).findall
        marks = "|".join(regex.escape(s) for s in sorted(automaton.special, key=len, reverse=True))
        self.special = regex.compile(f"({marks})") if marks else None
        self.arcs: dict[int, bool] = {}
        self.moves = dict(automaton.next_node)

    def word(self, word: bytes) -> list[int]:
        """The only accepted path: every beginning of a word has one encoding, so one last token."""
        a, arcs, moves, lengths = self.automaton, self.arcs, self.moves, self.lengths
        if len(arcs) + len(moves) > _TABLE_LIMIT:
            arcs.clear()
            moves = self.moves = dict(a.next_node)
        node, last = 0, []
        for byte in word:
            move = node << 8 | byte
            node = moves.get(move)
            if node is None:
                node = moves[move] = a.step(move >> 8, byte)
            last.append(a.longest[node])
        settled, open_ = [False] * len(word), [len(word) - 1]
        while open_:
            end = open_[-1]
            start = end - lengths[last[end]]
            if start >= 0 and not settled[start]:
                open_.append(start)
                continue
            arc = last[start] << 20 | last[end]
            if start < 0 or (arcs[arc] if arc in arcs else arcs.setdefault(arc, a.has_arc(last[start], last[end]))):
                settled[end] = True
                open_.pop()
            else:
                last[end] = a.shorter[last[end]]
        tokens, end = [], len(word) - 1
        while end >= 0:
            tokens.append(last[end])
            end -= lengths[tokens[-1]]
        return tokens[::-1]

    def text(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        if len(self.words) > _WORD_LIMIT:
            self.words = _Words(self, self.words)
        if self.special is None or not self.special.search(text):
            return b"".join(map(self.words.__getitem__, self.split(text)))
        parts = self.special.split(text)
        return b"".join(
            struct.pack("<I", self.automaton.special[part]) if i % 2 else b"".join(map(self.words.__getitem__, self.split(part)))
            for i, part in enumerate(parts)
        )


class _Words(dict):
    """Encoded words, filled in as they are met, from those met before if possible: a full table is
    followed by a new one, and words that go on occurring move there."""

    def __init__(self, encoder: Encoder, before: _Words | None = None):
        super().__init__()
        self.encoder, self.before = encoder, {} if before is None else before
        if before is not None:
            before.before = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            tokens = self.encoder.word(word.encode())
            ids = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(word) < 100:
            self[word] = ids
        return ids


def load(folder: str | None = None, name: str = "byte_bpe_50k.json") -> MergeAutomaton:
    return MergeAutomaton.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def decode(ids: bytes, automaton: MergeAutomaton) -> str:
    """The labels of the tokens' arcs, one after the other; bytes that are no valid UTF-8
    become replacement characters."""
    return b"".join(map(automaton.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode(
    texts: DataFrame, automaton: MergeAutomaton, key: str = "doc_id", text: str = "text", decoded: bool = False
) -> DataFrame:
    """``key`` and ``ids``, the token ids of each whole text, as little-endian 32-bit integers.

    With ``decoded``, a column of that name holds the text that the ids give back.  A null text
    counts as empty and has no tokens; repeated rows are encoded each; other columns are left
    out.  Strings of special tokens in a text become those tokens.
    """
    ship_package(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(automaton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_bytes(batch, text):
                ids = [shared.value.encoder.text(t or "") for t in part.column(text).to_pylist()]
                columns = {key: part.column(key), "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array([decode(i, shared.value) for i in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    wanted = texts.select(F.col(key), F.col(text).cast("string").alias(text))
    output = f"`{key}` {wanted.schema[key].dataType.simpleString()}, ids binary"
    return wanted.mapInArrow(run, output + ", decoded string" * decoded)
