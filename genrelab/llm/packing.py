"""Packing tokenised documents into sequences of fixed length by best-fit decreasing."""

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import rank_in_group, read_table, stored

SEQUENCE_TOKENS = 4096
END_ID = 1
_KNOWN_WORDS = 1_000_000
_NO_SPACE = "\x1c\x1d\x1e\x1f"  # where Python splits words and the tokenizer doesn't


class _Spelling(dict):
    """How the tokenizer's model spells each letter: in lower case, one sign for each byte. Learned letter by letter."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        small = self.tokenizer.normalizer.normalize_str(chr(letter))
        self[letter] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(small))
        return self[letter]


class WordTokenizer:
    """Token ids of whole texts as bytes, each word tokenised once while it is remembered.

    The tokenizer drops white space and joins no tokens across it, so the ids
    of a text are those of its words in order. Marks behind a word are tokens
    apart from it. Beyond _KNOWN_WORDS, all are forgotten, which bounds the
    memory.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.spelling, self.model = _Spelling(self.tokenizer), self.tokenizer.model
        self.words: dict[str, bytes] = {"": b""}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Letters need no splitting, so the model alone gives their ids; marks behind them are learned apart. Other words are tokenised whole."""
        known, tokenize, whole = self.words, self.model.tokenize, []
        for word in words:
            head = word if word.isalpha() else word.rstrip(punctuation)
            if not head.isalpha() or not head.isascii() and not (head.lower().isalpha() and is_normalized("NFC", head)):
                whole.append(word)
                continue
            if head not in known:
                known[head] = array("I", [token.id for token in tokenize(head.translate(self.spelling))]).tobytes()
            if head != word:
                tail = word[len(head):]
                if tail not in known:
                    known[tail], = self._ids([tail])
                known[word] = known[head] + known[tail]
        known.update(zip(whole, self._ids(whole)))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > _KNOWN_WORDS:
            self.words = {"": b""}
        split = [[] if any(c in t for c in _NO_SPACE) else t.split() for t in texts]
        self._learn(set().union(*split).difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) if words else self._ids([text])[0] for words, text in zip(split, texts)]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's token ids and end_id, cut only beyond capacity.

    ids holds little-endian unsigned 32-bit integers. Pieces count from 0 and
    start at multiples of capacity. A NULL or empty text has end_id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                texts = tokenizer.encode([t or "" for t in some.column(1).to_pylist()])
                rows = [(row, at // capacity, at, min(capacity, len(ids) // 4 - at), ids[4 * at:4 * (at + capacity)])
                        for row, ids in enumerate(x + end for x in texts) for at in range(0, len(ids) // 4, capacity)]
                of, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(of)), *map(pa.array, columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class OpenBins:
    """Open bins by remaining capacity, under a segment tree that finds the tightest one that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node //= 2

    def put(self, room: int, first: int, n: int) -> None:
        """n bins numbered from first now have this much room."""
        if n and room:
            self.bins[room].append((first, n))
            self._add(room, n)

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Up to most bins with exactly this much room: the first one's number and how many."""
        first, n = self.bins[room].pop()
        if n > most:
            self.bins[room].append((first + most, n - most))
            n = most
        self._add(room, -n)
        return first, n

    def tightest(self, need: int) -> int | None:
        """The least room of any open bin with at least the room needed."""
        node = need + self.leaves
        while not self.count[node]:
            while node % 2:  # a right child: nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where best-fit decreasing puts counts[length] items of each length.

    Items of one length behave alike, so they are placed together: the result
    is the packing of one item after another, but the work depends on the
    number of lengths and not of items. Rows: length, first item's rank in
    its length, how many items, first bin (one item for each bin from there),
    offset in the bin.
    """
    open_bins, placed, bins = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = open_bins.tightest(length)
            fit = (room or capacity) // length  # a bin in use stays the tightest while it has room for another
            full = left // fit
            items, wanted = (fit, full) if full else (left, 1)
            if room is None:
                room, first, n, bins = capacity, bins, wanted, bins + wanted
            else:
                first, n = open_bins.take(room, wanted)
            for i in range(items):
                placed.append((length, rank, n, first, capacity - room + i * length))
                rank += n
            left -= n * items
            open_bins.put(room - items * length, first, n)
    return np.array(placed, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """pieces (doc_id, piece, length and any other columns) with sequence_id and offset.

    One best-fit decreasing packing over all pieces: sequences are as few as
    that method gives for the whole table, whatever its partitioning. Only
    the count of pieces by length goes to the driver, at most capacity rows.
    Each piece then finds its place by its rank among the pieces of its
    length. Equal rows take different places. A piece with no length, or one
    outside 1 to capacity, has NULL for both. An empty table gives no rows.
    """
    fits = F.col("length").between(1, capacity)
    names = pieces.columns
    rows = pieces.select("length", "doc_id", "piece", F.struct("*").alias("piece_row"), F.monotonically_increasing_id().alias("row"))
    pieces = stored(rows)  # from here on row is fixed, so ranks are found without the token ids, which move only once
    counts = {r["length"]: r["count"] for r in pieces.where(fits).groupBy("length").count().collect()}
    plan = best_fit_decreasing(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    key = lambda length, rank: (length.astype(np.int64) << 44) + rank.astype(np.int64)
    starts = key(plan[:, 0], plan[:, 1])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = plan[np.searchsorted(starts, key(length.to_numpy(), rank.to_numpy()), side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + rank.to_numpy() - row[:, 1], "offset": row[:, 4]})

    placed = rank_in_group(pieces.where(fits).select("length", "doc_id", "piece", "row"), ["length"], ["doc_id", "piece", "row"], "rank").select(
        "row", place("length", "rank").alias("place"))
    return pieces.join(placed, "row", "left").select(*[F.col("piece_row")[c].alias(c) for c in names], "place.sequence_id", "place.offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_tokens(docs: DataFrame) -> DataFrame:
    """The packed sequences: each piece of each document with its token ids, sequence_id and offset there.

    The ids of a sequence's pieces, joined in the order of offset, are the sequence.
    """
    return pack(token_pieces(docs, default_tokenizer()))


def packed_layout(docs: DataFrame) -> DataFrame:
    """packed_tokens with a checksum in place of the token ids."""
    return packed_tokens(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_layout(read_table(spark, tables_dir, "documents"))
