"""Packing: documents laid end to end and cut into training sequences of bounded length.

Documents keep their order. A dynamic program chooses where to cut: after a document at no
cost, after a sentence for a small penalty, or within a long sentence for a larger one. A
cut's total cost is the least total of any earlier cut at most one window back, plus the
padding of the window between the two, plus its own penalty. As each window's padding is
the window length less the distance between its cuts, the best earlier cut is the least
``total + position`` in a sliding window, which a monotone queue gives in constant time.

Each partition of the input is one stream of documents, so no row is moved. Streams are
planned in blocks, and the last window of a block is planned again with the next one, so a
task holds one block, whatever the size of its partition.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

WINDOW = 1024
#: What a cut costs, in tokens of padding that it must save.
SENTENCE_CUT, INNER_CUT = 4.0, 24.0
#: Within a document, there is a place to cut at least each so many tokens.
INNER_STEP = 64
#: Tokens that are planned at once.
BLOCK = 1 << 20

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])
_ARROW = pa.schema([pa.field(f.name, pa.binary() if f.name == "ids" else pa.int64()) for f in PIECES.fields])

#: How byte-level BPE parts a text before merging: endings, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary as bytes: printable characters stand for themselves, others lie from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}


class TextEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    For byte-level BPE with ids in the order of its merges, which can be encoded by rank,
    several times as fast as by the tokenizer's list of merges. Texts with a special token's
    name in them go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        told = json.loads(definition)
        if told["model"]["type"] != "BPE" or (told["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("packing takes a byte-level BPE tokenizer")
        self.special = [t["content"] for t in told["added_tokens"]]
        ranks = {t: i for t, i in told["model"]["vocab"].items() if t not in self.special}
        self.by_rank = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=_byte_ranks(ranks), special_tokens={})

    def encode(self, text: str) -> bytes:
        if any(name in text for name in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.by_rank.encode_ordinary(text)).tobytes()


def sentence_tables(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """By token id: whether it ends in a sentence's last sign, and whether it begins with white space."""
    size = tokenizer.get_vocab_size()
    tokens = [tokenizer.id_to_token(i) or "" for i in range(size)]
    # In byte-level vocabularies, Ġ stands for a space and Ċ for a line feed.
    return (np.array([t.endswith((".", "!", "?", "Ċ")) for t in tokens]),
            np.array([t.startswith(("Ġ", "Ċ")) for t in tokens]))


def places_to_cut(ids: np.ndarray, ends: np.ndarray, blanks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a document may be cut (tokens before the cut) and what each cut costs."""
    n = len(ids)
    cost = np.full(n + 1, np.inf)
    cost[INNER_STEP:n:INNER_STEP] = INNER_CUT
    cost[1:n][ends[ids[:-1]] & blanks[ids[1:]]] = SENTENCE_CUT
    cost[n] = 0.0
    places = np.flatnonzero(cost < np.inf)
    return places, cost[places]


def choose_cuts(places: list[int], costs: list[float], window: int = WINDOW) -> list[int]:
    """The cuts, the last place among them, that make padding plus costs least.

    ``places`` rise and end with the stream's length; steps between them, and the first
    place, are at most ``window``.
    """
    totals, back = [0.0], [0]
    queue = deque([(0.0, 0, 0)])  # (total + position, position, index), rising
    for j, (at, cost) in enumerate(zip(places, costs), 1):
        while at - queue[0][1] > window:
            queue.popleft()
        best, _, i = queue[0]
        total = best - at + window + cost
        totals.append(total)
        back.append(i)
        key = total + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, at, j))
    cuts, j = [], len(places)
    while j:
        cuts.append(places[j - 1])
        j = back[j]
    return cuts[::-1]


class _Stream:
    """One partition's documents on their way into sequences."""

    def __init__(self, first_sequence: int, ends: np.ndarray, blanks: np.ndarray, window: int):
        self.sequence, self.ends, self.blanks, self.window = first_sequence, ends, blanks, window
        self.docs: list[tuple[int, np.ndarray, int]] = []  # (id, token ids, tokens already out)
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids, 0))
        self.held += len(ids)

    def cut(self, last: bool) -> Iterator[tuple]:
        """Pieces of all planned windows; the final one only if nothing follows."""
        places, costs, at = [], [], 0
        for _, ids, done in self.docs:
            p, c = places_to_cut(ids, self.ends, self.blanks)
            keep = p > done
            places.append(p[keep] - done + at)
            costs.append(c[keep])
            at += len(ids) - done
        if not at:
            return
        cuts = choose_cuts(np.concatenate(places).tolist(), np.concatenate(costs).tolist(), self.window)
        begin, k = 0, 0
        for end in cuts if last else cuts[:-1]:
            offset = 0
            while begin < end:
                doc_id, ids, done = self.docs[k]
                length = min(end - begin, len(ids) - done)
                yield doc_id, done, length, len(ids), self.sequence, offset, ids[done:done + length].tobytes()
                offset, begin = offset + length, begin + length
                self.docs[k] = (doc_id, ids, done + length)
                k += done + length == len(ids)
            self.sequence += 1
        self.docs = self.docs[k:]
        self.held = at - begin


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Pieces of documents (doc_id, text) in sequences of at most ``window`` tokens.

    ``tokenizer_file`` describes a byte-level BPE tokenizer and is read where the job is
    started. Every text, a missing one counting as empty, is followed by ``end_id``. Per
    piece: ``doc_id``, ``start`` and ``length`` in the document's tokens, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and the token ``ids`` as little-endian
    unsigned 32-bit integers. Rows with the same or no id are documents of their own; other
    columns are left out. Read ``docs`` from a stored table, so that a task run again
    meets the same documents in the same order.
    """
    if window < INNER_STEP:
        raise ValueError(f"a window takes at least {INNER_STEP} tokens")
    definition = docs.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer_file).to_str())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        stream = _Stream(TaskContext.get().partitionId() << 32, *sentence_tables(encoder.tokenizer), window)

        def out(last: bool) -> Iterator[pa.RecordBatch]:
            columns = list(zip(*stream.cut(last)))
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end_id.to_bytes(4, "little")
                stream.add(doc_id.as_py(), np.frombuffer(ids, "<u4"))
                if stream.held >= BLOCK:
                    yield from out(last=False)
        yield from out(last=True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
