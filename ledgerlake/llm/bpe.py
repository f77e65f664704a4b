"""Byte-level BPE: encode whole texts to token ids by merge ranks, and decode ids to bytes.

Many texts are split into pre-tokens at once, and their distinct pre-tokens are
merged side by side, one pair of each at a time.  In a long one, pairs wait in one bucket per merge rank; a bitmap in
two levels finds the lowest rank in use.  The work on a pre-token of n bytes thus
grows with n log n, so text without spaces of any length is no special case.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache, cached_property
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: Bytes of text that are split at once; a longer text is split alone.
SLICE_BYTES = 2_000_000
#: Pre-tokens of up to so many bytes are merged side by side, in groups of these widths; longer ones each alone.
WIDTHS = (8, 16, 32, 60)
#: Above all merge ranks, as a rank and its place are looked for as one number.
_NEVER = np.iinfo(np.int32).max

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point, with white space as Unicode defines it."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, range(len(kinds))))
    for kind, run in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(run, every):
            kinds[found.start():found.end()] = kind
    return kinds


def piece_starts(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of consecutive texts start, and the end of the last.

    ``codes`` are the code points, ``texts`` the places where texts start and the end.
    A pre-token is what this pattern matches, S being white space:
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^S\\p{L}\\p{N}]+|S+(?!\\S)|S+``
    """
    kind = _kinds()[codes]
    edge = np.zeros(len(codes) + 1, dtype=bool)
    edge[texts] = True
    start = edge.copy()
    start[1:-1] |= kind[1:] != kind[:-1]

    # The last white space before a word stands apart from the rest; if it is a space, the word joins it.
    words = np.flatnonzero(start & ~edge)
    words = words[kind[words - 1] == _SPACE]
    start[words - 1] = True
    start[words[codes[words - 1] == ord(" ")]] = False

    marks = np.flatnonzero(codes[:-1] == ord("'"))
    marks = marks[start[marks] & ~edge[marks + 1]]
    first = codes[marks + 1]
    short = marks[np.isin(first, [ord(c) for c in "stmd"])]
    marks = marks[np.isin(first, [ord(c) for c in "rvl"])]
    marks = marks[~edge[marks + 2]]
    pairs = codes[marks + 1].astype(np.int64) << 32 | codes[marks + 2]
    long = marks[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
    start[short + 1] = start[long + 1] = False
    start[short + 2] = start[long + 3] = True
    return np.flatnonzero(start)


class RankQueue:
    """Positions by rank, lowest rank first and leftmost first within it."""

    __slots__ = ("_waiting", "_groups", "_used")

    def __init__(self, ranks: int):
        self._waiting: dict[int, list[int]] = {}
        self._groups = [0] * ((ranks >> 8) + 1)  # a bit for each of 256 ranks in use
        self._used = 0  # a bit for each group in use

    def push(self, rank: int, position: int) -> None:
        waiting = self._waiting.get(rank)
        if waiting is not None:
            heappush(waiting, position)
            return
        self._waiting[rank] = [position]
        group = rank >> 8
        self._groups[group] |= 1 << (rank & 255)
        self._used |= 1 << group

    def pop(self) -> tuple[int, int] | None:
        """The next (rank, position), or None if nothing waits."""
        used = self._used
        if not used:
            return None
        lowest = used & -used
        group = lowest.bit_length() - 1
        bits = self._groups[group]
        bit = bits & -bits
        rank = group << 8 | bit.bit_length() - 1
        waiting = self._waiting[rank]
        if len(waiting) > 1:
            return rank, heappop(waiting)
        del self._waiting[rank]
        self._groups[group] = bits = bits ^ bit
        if not bits:
            self._used = used ^ lowest
        return rank, waiting[0]


class PairRanks:
    """The merge rank of two neighbouring tokens, for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int], none: int):
        found = [(ranks[token[:i]] * (none + 1) + ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        keys, merged = np.array(found, np.int64).reshape(-1, 2).T
        self._none = none
        self._shift = np.uint64(64 - max(8, 3 + len(keys).bit_length()))
        groups = self._groups(keys)
        order = np.argsort(groups, kind="stable")
        self._keys, self._merged = keys[order], merged[order]
        self._first = np.searchsorted(groups[order], np.arange((1 << 64 - int(self._shift)) + 1)).astype(np.int32)

    def _groups(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``none``."""
        keys = left * (self._none + 1) + right
        groups = self._groups(keys)
        at, end = self._first[groups], self._first[groups + 1]
        ranks = np.full(len(keys), self._none, np.int64)
        open_ = np.flatnonzero(at < end)
        while len(open_):
            place = at[open_]
            same = self._keys[place] == keys[open_]
            ranks[open_[same]] = self._merged[place[same]]
            at[open_] += 1
            open_ = open_[~same & (place + 1 < end[open_])]
        return ranks


class Codec:
    """Encodes and decodes with one set of merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._none = max(ranks.values()) + 1
        self._queue = RankQueue(self._none)
        tokens = [b""] * self._none
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())

    @cached_property
    def _pairs(self) -> PairRanks:
        return PairRanks(self.ranks, self._none)

    @cached_property
    def _bytes(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def _byte_pairs(self) -> np.ndarray:
        left, right = np.divmod(np.arange(1 << 16), 256)
        return self._pairs.of(self._bytes[left], self._bytes[right])

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens, one after another, and how many each has."""
        _, ends, data = pieces.buffers()
        ends = np.frombuffer(ends, np.int32)[:len(pieces) + 1] if len(pieces) else np.zeros(1, np.int32)
        data = np.append(np.frombuffer(data or b"", np.uint8), np.zeros(WIDTHS[-1], np.uint8))
        begins, sizes = ends[:-1].astype(np.int64), np.diff(ends)
        whole = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy(zero_copy_only=False)
        found = [(np.flatnonzero(whole >= 0), np.ones(np.count_nonzero(whole >= 0), np.int64), whole[whole >= 0])]
        for low, width in zip((0, *WIDTHS), WIDTHS):
            some = np.flatnonzero((whole < 0) & (sizes > low) & (sizes <= width))
            for part in np.array_split(some, len(some) * width // 500_000 + 1):
                found.append((part, *self._merged(data[begins[part] + np.arange(width)[:, None]], sizes[part])))
        for i in np.flatnonzero((whole < 0) & (sizes > WIDTHS[-1])):
            ids = self._encode_long(pieces[int(i)].as_py())
            found.append((np.array([i]), np.array([len(ids)]), np.array(ids, np.int64)))
        place, counts, ids = (np.concatenate(x) for x in zip(*found))
        lengths = np.zeros(len(pieces), np.int64)
        lengths[place] = counts
        to = np.repeat((np.cumsum(lengths) - lengths)[place] - np.cumsum(counts) + counts, counts) + np.arange(len(ids))
        ordered = np.empty(len(ids), np.int32)
        ordered[to] = ids
        return ordered, lengths

    def _merged(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and all ids.

        Each column of ``data`` starts with the bytes of a piece.  The last two rows
        of the other arrays lie outside the pieces.
        """
        (width, count), none = data.shape, self._none
        rows = np.arange(width)[:, None]
        symbols = np.full((width + 2, count), none, np.int64)
        symbols[:width] = np.where(rows < sizes, self._bytes[data], none)
        after = np.repeat(np.arange(1, width + 3)[:, None], count, axis=1)
        before = np.repeat(np.arange(-1, width + 1)[:, None], count, axis=1)
        before[0] = width + 1
        waiting = np.full((width + 2, count), _NEVER, np.int32)  # rank and row of the pair that starts in each row
        ranks = self._byte_pairs[data[:-1].astype(np.int64) << 8 | data[1:]]
        waiting[:width - 1] = np.where((rows[1:] < sizes) & (ranks < none), ranks << 6 | rows[:-1], _NEVER)

        def pair(row: np.ndarray, column: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            rank = self._pairs.of(left, right)
            waiting[row, column] = np.where(rank < none, rank << 6 | row, _NEVER)

        column = np.arange(count)
        while len(column):
            lowest = (waiting if len(column) == count else waiting.take(column, axis=1)).min(axis=0)
            column, lowest = column[lowest < _NEVER], lowest[lowest < _NEVER]
            rank, row = lowest.astype(np.int64) >> 6, lowest & 63
            middle = after[row, column]
            end, left = after[middle, column], before[row, column]
            symbols[row, column], symbols[middle, column] = rank, none
            waiting[middle, column] = _NEVER
            after[row, column], before[end, column] = end, row
            pair(row, column, rank, symbols[end, column])
            pair(left, column, symbols[left, column], rank)
        symbols = symbols[:width].T
        return np.count_nonzero(symbols < none, axis=1), symbols[symbols < none]

    def _encode_long(self, piece: bytes) -> list[int]:
        """The ids of one pre-token of any length."""
        ranks, n = self.ranks, len(piece)
        rank_of, push, pop = ranks.get, self._queue.push, self._queue.pop
        after = list(range(1, n + 1))  # where the next symbol starts; 0: merged into an earlier one
        before = list(range(-1, n - 1))
        for i in range(n - 1):
            if (rank := rank_of(piece[i:i + 2])) is not None:
                push(rank, i)
        while (lowest := pop()) is not None:
            rank, i = lowest
            middle = after[i]
            if not middle or middle == n:
                continue
            end = after[middle]
            if rank_of(piece[i:end]) != rank:
                continue  # the pair has changed since
            after[i], after[middle] = end, 0
            if end < n:
                before[end] = i
                if (right := rank_of(piece[i:after[end]])) is not None:
                    push(right, i)
            if (left := before[i]) >= 0 and (rank := rank_of(piece[left:end])) is not None:
                push(rank, left)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of each text, for one slice of the texts after another; NULL counts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not len(texts):
            return
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield self._encode_slice(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
            at = to

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        codes = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of code points, in bytes
        texts = np.searchsorted(places, offsets)
        starts = piece_starts(codes, texts)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
            None, pa.py_buffer(places[starts].astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()

        ids, lengths = self.encode_pieces(pieces.dictionary)
        ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(ids))
        before = np.append(0, np.cumsum(lengths[pieces.indices.to_numpy()]))  # ids before each pre-token
        return pa.ListArray.from_arrays(pa.array(before[np.searchsorted(starts, texts)], pa.int32()),
                                        ids.take(pieces.indices).flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that the ids of each row stand for."""
        tokens = self._tokens.cast(pa.large_binary()).take(ids.flatten())
        _, ends, data = tokens.buffers()
        ends = np.frombuffer(ends, np.int64)[:len(tokens) + 1] if len(tokens) else np.zeros(1, np.int64)
        rows = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [
            None, pa.py_buffer(ends[rows.astype(np.int64)]), data or pa.py_buffer(b"")]).cast(pa.binary())


_codecs: dict[str, Codec] = {}


def _codec(ranks_file: bytes) -> Codec:
    """The codec of a rank file's content, made once in each worker process."""
    key = hashlib.sha256(ranks_file).hexdigest()
    if key not in _codecs:
        pairs = (line.split() for line in ranks_file.splitlines() if line)
        _codecs[key] = Codec({base64.b64decode(token): int(rank) for token, rank in pairs})
    return _codecs[key]


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """The content of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, ranks_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of the id and ``ids``, the tokens of the whole text; NULL and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            at = 0
            for ids in codec.encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(ids)), ids], [id_col, "ids"])
                at += len(ids)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>")


def decoded(tokens: DataFrame, ranks_file: bytes) -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the bytes that their ids stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*rows.columns, codec.decode(rows.column("ids"))],
                                                 [*rows.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decode, f"{fields}, decoded binary")
