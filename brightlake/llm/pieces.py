"""Encoding texts into the pieces of a SentencePiece model, and back.

The distinct words of a batch are joined into one text with a suffix array.
A binary search for every piece gives the range of suffixes that start with
it, and so every place where the piece occurs.  Those places, sorted by
position, are the edges along which neighbouring symbols may join; they are
relaxed best score first until no edge is left, as byte-pair models ask.
Characters without a piece are written as their bytes, and so is the mark that
stands for a space in pieces, so that decoding gives back any text.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Characters of distinct words matched at a time, and words and their pieces remembered by a task, which bound its memory.
MATCHED_AT_ONCE = 1 << 20
WORDS_KEPT = 1 << 20
PIECES_KEPT = 1 << 23
#: Words with more characters are joined one by one; in scripts without spaces a whole text can be one word.
LONG_WORD = 128
DOCS_AT_ONCE = 1024
#: Alphabet codes take 15 bits, so that four fit into one sort key.
CODE_BITS = 15
NONE = np.int64(1) << 62


class Vocabulary(NamedTuple):
    """A model's pieces as arrays, small enough to travel with each job."""

    codes: np.ndarray
    letters: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray
    decoded: list[bytes]
    newline_apart: bool


def load_vocabulary(model_path: str) -> Vocabulary:
    """Read a byte-pair model with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    size = model.get_piece_size()
    text = [model.id_to_piece(i) for i in range(size)]
    ids = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if any(SPACE in text[i].lstrip(SPACE) for i in ids):
        raise ValueError("pieces that span several words are not supported")
    characters = sorted({c for i in ids for c in text[i]})
    alphabet = {ord(c): n for n, c in enumerate(characters, 2)}
    if len(alphabet) + 2 > 1 << CODE_BITS:
        raise ValueError("the model's alphabet is too large")
    lengths = np.array([len(text[i]) for i in ids])
    letters = np.zeros((len(ids), lengths.max()), np.int64)
    for row, i in enumerate(ids):
        letters[row, :lengths[row]] = [alphabet[ord(c)] for c in text[i]]
    alphabet[ord(" ")] = alphabet.pop(ord(SPACE))
    by_byte = {int(text[i][3:-1], 16): i for i in range(size) if model.is_byte(i)}
    decoded = [bytes([int(text[i][3:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else text[i].replace(SPACE, " ").encode()
               for i in range(size)]
    codes = np.ones(0x110000, np.int16)
    codes[list(alphabet)] = list(alphabet.values())
    return Vocabulary(codes, letters, lengths, np.array(ids, np.int32),
                      np.unique([-model.get_score(i) for i in ids], return_inverse=True)[1].astype(np.int64),
                      np.array([by_byte[b] for b in range(256)], np.int32), decoded, not any("\n" in text[i] for i in ids))


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of ``codes``' suffixes, ordered by their first ``depth`` codes at least."""
    padded = np.append(codes, np.zeros(4, np.int64))
    key = sum(padded[i:i + len(codes)] << (CODE_BITS * (3 - i)) for i in range(4))
    known = 4
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        rank = np.empty(len(codes), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        key = rank << 32
        key[:-known] |= rank[known:]
        known *= 2


def occurrences(codes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a piece occurs: its start, and the row of the piece."""
    suffixes = suffix_array(codes, vocabulary.letters.shape[1])
    padded = np.append(codes, np.zeros(vocabulary.letters.shape[1], np.int64))
    low, high = np.zeros(len(vocabulary.ids), np.int64), np.full(len(vocabulary.ids), len(codes))
    for depth in range(vocabulary.letters.shape[1]):
        rows = np.flatnonzero((vocabulary.lengths > depth) & (low < high))
        wanted = vocabulary.letters[rows, depth]
        ends = []
        for bound in (wanted, wanted + 1):
            lo, hi = low[rows], high[rows]
            while (open_ := lo < hi).any():
                middle = (lo + hi) >> 1
                below = padded[suffixes[np.minimum(middle, len(codes) - 1)] + depth] < bound
                lo, hi = np.where(open_ & below, middle + 1, lo), np.where(open_ & ~below, middle, hi)
            ends.append(lo)
        low[rows], high[rows] = ends
    count = np.maximum(high - low, 0)
    piece = np.repeat(np.arange(len(count)), count)
    return suffixes[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())], piece


def join_long_word(start: int, stop: int, edges: np.ndarray, width: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the symbols of the word from ``start`` to ``stop`` after all joins.

    Possible joins wait in a heap, so the time grows with the word's length and not with its square.
    """
    ends = list(range(start + 1, stop + 1))
    before = list(range(start - 1, stop - 1))
    waiting: list[tuple[int, int, int]] = []

    def offer(left: int) -> None:
        right = ends[left - start]
        if right < stop and (span := ends[right - start] - left) < width and (edge := edges[left * width + span]) >= 0:
            heapq.heappush(waiting, (int(ranks[edge]), left, left + span))

    for left in range(start, stop - 1):
        offer(left)
    while waiting:
        _, left, end = heapq.heappop(waiting)
        right = ends[left - start]
        if not start < right < stop or ends[right - start] != end:
            continue  # one of the two symbols has been joined to another since
        ends[left - start], ends[right - start] = end, 0
        if end < stop:
            before[end - start] = left
            offer(left)
        if before[left - start] >= start:
            offer(before[left - start])
    found = np.array(ends)
    kept = np.flatnonzero(found)
    return kept + start, found[kept]


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words one after another, and how many each word has."""
    points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(w) for w in words])
    first = np.cumsum(sizes + 1) - sizes - 1
    codes = vocabulary.codes[points].astype(np.int64)
    codes[first + sizes] = 0

    start, piece = occurrences(codes, vocabulary)
    width = vocabulary.letters.shape[1] + 1
    edges = np.full(len(codes) * width, -1, np.int32)
    edges[start * width + vocabulary.lengths[piece]] = piece

    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for row in np.flatnonzero(sizes > LONG_WORD).tolist():
        symbol, end = join_long_word(int(first[row]), int(first[row] + sizes[row]), edges, width, vocabulary.ranks)
        done.append((symbol, end, np.full(len(symbol), row)))
    short = np.flatnonzero(sizes <= LONG_WORD)
    word = np.repeat(short, sizes[short])
    symbol = np.arange(len(word)) + np.repeat(first[short] - np.cumsum(sizes[short]) + sizes[short], sizes[short])
    end = symbol + 1
    while len(symbol):
        span = end[1:] - symbol[:-1]
        edge = np.where((word[1:] == word[:-1]) & (span < width), edges[symbol[:-1] * width + np.minimum(span, width - 1)], -1)
        cost = np.append(np.where(edge >= 0, vocabulary.ranks[edge] << 32 | np.arange(len(edge)), NONE), NONE)
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.minimum.reduceat(cost, heads)
        joins = best < NONE
        left = best[joins] & 0xFFFFFFFF
        end[left] = end[left + 1]
        kept = np.repeat(joins, np.diff(heads, append=len(word)))
        done.append((symbol[~kept], end[~kept], word[~kept]))
        kept[left + 1] = False
        symbol, end, word = symbol[kept], end[kept], word[kept]

    symbol, end, word = (np.concatenate([d[i] for d in done]) for i in range(3)) if done else (np.zeros(0, np.int64),) * 3
    by_place = np.argsort(symbol)
    symbol, end, word = symbol[by_place], end[by_place], word[by_place]
    piece = edges[symbol * width + end - symbol]
    ids, count = vocabulary.ids[piece], np.ones(len(piece), np.int64)
    if len(missing := np.flatnonzero(piece < 0)):
        as_bytes = {int(c): chr(c).encode("utf-8", "surrogatepass") for c in np.unique(points[symbol[missing]])}
        written = [as_bytes[int(c)] for c in points[symbol[missing]]]
        count[missing] = [len(b) for b in written]
        ids = np.repeat(ids, count)
        ids[np.repeat(piece < 0, count)] = vocabulary.byte_ids[np.frombuffer(b"".join(written), np.uint8)]
    return ids, np.bincount(word, weights=count, minlength=len(words)).astype(np.int64)


class Words(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes batches of texts and remembers the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        apart = "\n" if vocabulary.newline_apart else ""
        self.split = re.compile(rf" *[^ {apart}]+| +" + (f"|{apart}" if apart else ""))
        self._forget()

    def _forget(self) -> None:
        self.known = Words()
        self.ids, self.start, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        parts = np.split(np.arange(len(words)), np.flatnonzero(np.diff(ends // MATCHED_AT_ONCE)) + 1)
        found = [encode_words(words[p[0]:p[-1] + 1], self.vocabulary) for p in parts if len(p)]
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        self.count = np.concatenate([self.count, *(count for _, count in found)])
        self.start = np.cumsum(self.count) - self.count

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for null and empty texts."""
        if len(self.known) > WORDS_KEPT or len(self.ids) > PIECES_KEPT:
            self._forget()
        before = len(self.known)
        split = [self.split.findall(f" {t}") if t else [] for t in texts]
        rows_of = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in split]
        self._learn(list(islice(self.known, before, None)))
        found = []
        for rows in rows_of:
            count = self.count[rows]
            found.append(self.ids[np.repeat(self.start[rows] - np.cumsum(count) + count, count) + np.arange(count.sum())])
        return found


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that was encoded."""
    return b"".join(map(vocabulary.decoded.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def encode_column(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``pieces``, ``n_pieces`` and ``restored`` in place of ``text``.

    ``restored`` tells whether decoding gave the text back exactly.  Null and
    empty texts have no pieces.  Columns of those names are replaced.
    """
    added = ("pieces", "n_pieces", "restored")
    kept = [c for c in docs.columns if c != "text" and c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for whole in batches:
            for i in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(i, DOCS_AT_ONCE)
                texts = batch.column(len(kept)).to_pylist()
                found = encoder.encode(texts)
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                restored = [decode(ids, vocabulary) == (text or "") for ids, text in zip(found, texts)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found), pa.int32())),
                     pa.array(np.diff(offsets), pa.int32()), pa.array(restored)], [*kept, *added])

    source = docs.select(*kept, F.col("text").cast("string"))
    return source.mapInArrow(run, source.drop("text").withColumns(
        {"pieces": F.array(F.lit(0)), "n_pieces": F.lit(0), "restored": F.lit(True)}).schema)


def default_model() -> str:
    """The public byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, each checked by decoding it again."""
    return encode_column(read_table(spark, root, "documents").select("doc_id", "text"), load_vocabulary(default_model()))
