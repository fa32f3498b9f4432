"""Byte-level byte-pair encoding and decoding of whole texts.

Splitting a text into pieces is done on whole batches at once. Every code point becomes a
symbol, and every symbol is a function between the states of a small automaton ("inside a run
of letters", "after a single space", ...). Composing functions is associative, so the state at
every code point comes from a prefix scan over function numbers, with one table look-up for
each pair. Pieces then go through a cache to the merge loop, which only sees new ones.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from skuline.llm.arrow_columns import with_arrow_column

# Symbols. A white-space character directly before other text is "last": U+0020 joins the
# piece after it, any other one stands alone. An apostrophe can open a contraction whose tail
# is one letter (s t m d) or two (re ve ll).
LETTER, NUMBER, OTHER, SPACE, LAST_SPACE, LAST_BLANK, SHORT_TAIL, LONG_TAIL, TEXT_START = range(9)
# States: what the piece that holds the last code point can take in next.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_BLANKS, AFTER_SPACE, TAIL_1, TAIL_2 = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a new piece begins at the symbol."""
    if symbol == TEXT_START:
        return FREE, True
    if symbol == LETTER:
        if state in (TAIL_1, TAIL_2):
            return (FREE if state == TAIL_1 else TAIL_1), False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_SPACE)
    if symbol == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, AFTER_SPACE)
    if symbol in (SHORT_TAIL, LONG_TAIL) and state not in (IN_OTHER, AFTER_SPACE):
        return (TAIL_1 if symbol == SHORT_TAIL else TAIL_2), True
    if symbol in (OTHER, SHORT_TAIL, LONG_TAIL):
        return IN_OTHER, state not in (IN_OTHER, AFTER_SPACE)
    if symbol == SPACE:
        return IN_BLANKS, state != IN_BLANKS
    return (AFTER_SPACE if symbol == LAST_SPACE else FREE), True


def _transition_functions() -> tuple[bytes, bytes, bytes, int]:
    """All functions the symbols can compose to, as tables over their numbers: that of each
    symbol, the composition of each pair ``first * count + second``, the constant state each
    leads to (OPEN if that depends on the state before), and their count."""
    functions = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(9)]
    known = list(dict.fromkeys(functions))
    for f in known:  # grows while it is read, until no composition is new
        for g in list(known):
            for new in (tuple(g[x] for x in f), tuple(f[x] for x in g)):
                if new not in known:
                    known.append(new)
    number = {f: i for i, f in enumerate(known)}
    pairs = bytes(number[tuple(g[x] for x in f)] for f in known for g in known)
    constant = bytes(f[0] if len(set(f)) == 1 else OPEN for f in known)
    return bytes(number[f] for f in functions), pairs, constant, len(known)


OPEN = 255
FUNCTION_OF_SYMBOL, COMPOSED, CONSTANT_STATE, FUNCTIONS = _transition_functions()
BEGINS_PIECE = bytes(_step(state, symbol)[1] for state in range(8) for symbol in range(9))


def _look_up(table: bytes, keys: np.ndarray) -> np.ndarray:
    return np.frombuffer(keys.tobytes().translate(table.ljust(256, b"\0")), np.uint8)


def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for each code point, by the tokenizer library's own Unicode tables."""
    import tiktoken

    points = [*range(0xD800), *range(0xE000, 0x110000)]
    every = "".join(map(chr, points))
    single_bytes = {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        matcher = tiktoken.Encoding(f"class-{kind}", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(matcher.encode_ordinary(every)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return classes


def piece_starts(text: str, classes: np.ndarray) -> np.ndarray:
    """Where the pieces of a text begin, in code points."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(points)
    symbols = np.empty(n + 1, np.uint8)
    symbols[0] = TEXT_START
    kinds = symbols[1:]
    np.take(classes, points, out=kinds)
    blank = kinds == SPACE
    last = np.flatnonzero(blank[:-1] & ~blank[1:])
    kinds[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero(points == 0x27)
    for at in quotes[quotes < n - 1]:
        tail = text[at + 1 : at + 3]
        if tail[0] in "stmd":
            kinds[at] = SHORT_TAIL
        elif tail in ("re", "ve", "ll"):
            kinds[at] = LONG_TAIL
    composed, reach = _look_up(FUNCTION_OF_SYMBOL, symbols), 1
    states = _look_up(CONSTANT_STATE, composed)
    while (states[reach:] == OPEN).any():
        joined = _look_up(COMPOSED, composed[:-reach] * np.uint8(FUNCTIONS) + composed[reach:])
        composed, reach = np.concatenate([composed[:reach], joined]), 2 * reach
        states = _look_up(CONSTANT_STATE, composed)
    return np.flatnonzero(_look_up(BEGINS_PIECE, states[:-1] * np.uint8(9) + kinds))


class PairMerger:
    """Merges the tokens of many pieces at once: in each round every piece joins its
    neighbouring pair of lowest rank, the leftmost of equals."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        self.size = max(ranks.values()) + 1
        pairs = {
            left * self.size + right: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each non-empty piece, packed as little-endian 32-bit numbers."""
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = self._ranks(ids, piece, np.arange(len(ids)))
        while len(ids):
            first = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            length = np.diff(np.r_[first, len(ids)])
            best = np.repeat(np.minimum.reduceat(rank, first), length)
            ended = best == self.size
            done.append((piece[ended], ids[ended]))
            ids, piece, rank, best = ids[~ended], piece[~ended], rank[~ended], best[~ended]
            at = np.flatnonzero(rank == best)
            at = at[np.r_[True, piece[at][1:] != piece[at][:-1]]] if len(at) else at
            ids[at] = rank[at]
            ids, piece, rank = (np.delete(x, at + 1) for x in (ids, piece, rank))
            at = at - np.arange(len(at))  # where the joined tokens are now; only pairs with them are new
            new = np.concatenate([at, at[at > 0] - 1])
            rank[new] = self._ranks(ids, piece, new)
        owner = np.concatenate([a for a, _ in done])
        order = np.argsort(owner, kind="stable")
        packed = np.concatenate([b for _, b in done])[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _ranks(self, ids: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For the tokens at some places the id that each and the next one of its piece join to, else ``size``."""
        after = np.minimum(at + 1, len(ids) - 1)
        pairs = ids[at] * self.size + ids[after]
        found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        known = (self.keys[found] == pairs) & (piece[at] == piece[after]) & (after > at)
        return np.where(known, self.joined[found], self.size)


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> bytes:
    """The ids of one long piece in time close to linear: a heap of pairs over linked parts."""
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    alive = bytearray(b"\1" * n)
    while heap:
        _, i, end = heapq.heappop(heap)
        j = ends[i]
        if not alive[i] or j >= n or ends[j] != end:
            continue
        alive[j], ends[i] = 0, end
        if end < n:
            before[end] = i
            if (r := ranks.get(piece[i : ends[end]])) is not None:
                heapq.heappush(heap, (r, i, ends[end]))
        if (h := before[i]) >= 0 and (r := ranks.get(piece[h:end])) is not None:
            heapq.heappush(heap, (r, h, end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return np.array(out, "<u4").tobytes()


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Ranks by token bytes from lines of base64 token and rank."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def _runs_of_texts(texts: list[str], max_chars: int = 500_000) -> Iterator[list[str]]:
    some, chars = [], 0
    for text in texts:
        if some and chars + len(text) > max_chars:
            yield some
            some, chars = [], 0
        some.append(text)
        chars += len(text)
    if some:
        yield some


class Tokenizer:
    """Encodes and decodes texts by a table of ranks. One is kept for each Python worker."""

    _loaded: dict[str, Tokenizer] = {}

    def __init__(self, ranks: dict[bytes, int], max_cached: int = 150_000, long_piece: int = 64) -> None:
        self.ranks, self.max_cached, self.long_piece = ranks, max_cached, long_piece
        self.classes = code_point_classes()
        self.merger = PairMerger(ranks)
        self.piece_ids: dict[str, bytes] = {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    @classmethod
    def of_file(cls, name: str) -> Tokenizer:
        if name not in cls._loaded:
            with open(SparkFiles.get(name), "rb") as lines:
                cls._loaded[name] = cls(read_ranks(lines))
        return cls._loaded[name]

    def learn(self, pieces: set[str]) -> None:
        """Put the ids of new pieces into the cache."""
        if len(self.piece_ids) > self.max_cached:
            self.piece_ids.clear()
        new = list(pieces.difference(self.piece_ids))
        whole = [piece.encode() for piece in new]
        short = [i for i, piece in enumerate(whole) if len(piece) <= self.long_piece]
        if short:
            self.piece_ids.update(zip([new[i] for i in short], self.merger.merge([whole[i] for i in short])))
        self.piece_ids.update((new[i], merge_long(p, self.ranks)) for i, p in enumerate(whole) if len(p) > self.long_piece)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its token ids, and the byte of its UTF-8 form where each token begins."""
        for some in _runs_of_texts(texts):
            pieces = [self.pieces(text) for text in some]
            self.learn(set().union(*pieces))
            for own in pieces:
                ids = np.frombuffer(b"".join(map(self.piece_ids.__getitem__, own)), "<u4")
                lengths = self.lengths[ids]
                yield ids, (np.cumsum(lengths) - lengths).astype("<u4")

    def pieces(self, text: str) -> list[str]:
        starts = piece_starts(text, self.classes).tolist()
        return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """Put the bytes of each token at its kept offset."""
        lengths = self.lengths[ids]
        from_table = np.repeat(self.begins[ids] - offsets, lengths)
        return self.token_bytes[from_table + np.arange(len(from_table))].tobytes()


def share_ranks(spark: SparkSession, ranks_path: str) -> str:
    """Hand the rank file to every executor; returns the name it has there."""
    spark.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def with_tokens(documents: DataFrame, ranks_name: str) -> DataFrame:
    """Add ``tokens`` for each whole ``text``: a struct of ``ids`` and ``offsets``, both packed little-endian
    unsigned 32-bit numbers (the layout in which training loaders map token files).

    ``ids`` are the tokens; ``offsets`` say at which byte of the text each begins. NULL encodes like
    an empty text, as no tokens. Strings that look like special tokens are ordinary text. A
    column ``tokens`` is replaced; all others pass through."""

    def encoded(batch: pa.RecordBatch) -> pa.Array:
        texts = [text or "" for text in batch["text"].to_pylist()]
        rows = [(ids.tobytes(), offsets.tobytes()) for ids, offsets in Tokenizer.of_file(ranks_name).encode(texts)]
        return pa.StructArray.from_arrays([pa.array([row[i] for row in rows], pa.binary()) for i in (0, 1)], ["ids", "offsets"])

    return with_arrow_column(documents, "tokens", "struct<ids: binary, offsets: binary>", encoded)


def with_decoded(encoded: DataFrame, ranks_name: str) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes of the text that ``tokens`` (as :func:`with_tokens` makes them) stand for."""

    def decoded(batch: pa.RecordBatch) -> pa.Array:
        tokenizer = Tokenizer.of_file(ranks_name)
        numbers = [[np.frombuffer(x, "<u4") for x in batch["tokens"].field(i).to_pylist()] for i in (0, 1)]
        return pa.array([tokenizer.decode(ids, offsets) for ids, offsets in zip(*numbers)], pa.binary())

    return with_arrow_column(encoded, "decoded", "binary", decoded)
