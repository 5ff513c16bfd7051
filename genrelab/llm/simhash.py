"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering of candidates.

A fingerprint has 64 bits, seen as a ring of four 16-bit segments. If two
fingerprints differ in at most d < 4 bits, some segment starts a chain around
the ring whose first l segments differ in at most l * d / 4 bits together, for
every l. The first segment of such a chain is therefore equal, and the second
differs in at most one bit, so one of its halves is equal too: 24 equal bits,
in one of eight places, find every pair. The rest of the chain condition then
prunes the candidates before the full Hamming distance is taken.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, stored
from .components import connected_components

SEGMENTS, SEGMENT_BITS = 4, 16
HASH_SEED = 42
BLOCK_ROWS = 4096
_HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one text: a bit is 1 if more than half of the shingle hashes have it."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(shingles), _HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles[i:i + _HASHES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits held in a long; a NULL text counts as empty."""
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t or b"", shingle_words) for t in texts], dtype="uint64").astype("int64")

    return docs.select("doc_id", F.pandas_udf(simhash, "long")(F.col("text").cast("binary")).alias("fingerprint"))


def _bits(x: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Differing bits in each row's given segment."""
    return np.bitwise_count((x >> (segment % SEGMENTS * SEGMENT_BITS).astype(np.uint64)) & np.uint64(0xFFFF))


def _similar(x: np.ndarray, start: np.ndarray, max_distance: int) -> np.ndarray:
    """Whether the differences x keep every budget of the chain from segment start, the last being the whole ring."""
    kept = np.arange(len(x))
    total = np.zeros(len(x), np.int64)
    for length in range(1, SEGMENTS + 1):
        total = total + _bits(x[kept], start[kept] + length - 1)
        within = total * SEGMENTS <= length * max_distance
        kept, total = kept[within], total[within]
    out = np.zeros(len(x), bool)
    out[kept] = True
    return out


class _Forest:
    """Groups of positions; keeps only links that join two groups."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> list[int]:
        used = []
        for i in np.flatnonzero(self.parent[a] != self.parent[b]):
            x, y = int(a[i]), int(b[i])
            while self.parent[x] != x:
                x = int(self.parent[x])
            while self.parent[y] != y:
                y = int(self.parent[y])
            if x != y:
                self.parent[max(x, y)] = min(x, y)
                used.append(i)
        while used and (self.parent != self.parent[self.parent]).any():
            self.parent = self.parent[self.parent]
        return used


def _links_in(block: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    """Links that hold together what is similar within each bucket; rows of a bucket lie side by side."""
    prints = block["fingerprint"].to_numpy().view(np.uint64)
    place = block["place"].to_numpy().astype(np.int64)
    bucket = block.groupby(["place", "key", "first", "second"], sort=False).ngroup().to_numpy()
    forest, found = _Forest(len(block)), []
    left = np.arange(len(block))
    for lag in range(1, len(block)):
        left = left[left + lag < len(block)]
        left = left[bucket[left] == bucket[left + lag]]
        if not len(left):
            break
        close = left[_similar(prints[left] ^ prints[left + lag], place[left] // 2, max_distance)]
        used = close[forest.join(close, close + lag)]
        found.append(np.stack([prints[used], prints[used + lag]]))
    a, b = np.concatenate(found, axis=1).view(np.int64) if found else np.zeros((2, 0), np.int64)
    return pd.DataFrame({"a": a, "b": b})


def similar_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints within max_distance bits of each other.

    Fingerprints that share a key form a bucket. Large buckets are cut into
    blocks of about BLOCK_ROWS, and each pair of blocks is compared by itself,
    so no task holds more than two blocks. A comparison returns a spanning
    forest, not all pairs: at most one link per fingerprint and block pair.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")
    x = F.col("fingerprint")
    piece = lambda shift, mask: F.shiftrightunsigned(x, shift % 64).bitwiseAND(F.lit(mask))
    keys = [F.struct(F.lit(2 * s + half).alias("place"),
                     (piece(16 * s, 0xFFFF) * 256 + piece(16 * s + 16 + 8 * half, 0xFF)).alias("key"))
            for s in range(SEGMENTS) for half in (0, 1)]
    keyed = prints.select(x, F.inline(F.array(*keys)))
    blocks = keyed.groupBy("place", "key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"),
                                               F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = (keyed.join(blocks, ["place", "key"]).withColumn("own", own).withColumn("other", other)
              .select("fingerprint", "place", "key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")))
    bucket = ["place", "key", "first", "second"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:  # a bucket may go on in the next frame
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = (frame[bucket] == frame[bucket].iloc[-1]).all(axis=1).to_numpy() if len(frame) else np.zeros(0, bool)
            rest = frame[last]
            yield _links_in(frame[~last].reset_index(drop=True), max_distance)
        if rest is not None and len(rest):
            yield _links_in(rest.reset_index(drop=True), max_distance)

    return paired.repartition(*bucket).sortWithinPartitions(*bucket).mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of docs.

    fingerprint is a long. component_id is the least doc_id that can be
    reached over fingerprints within max_distance bits, the row's own
    included. Equal fingerprints are one node of the graph, so copies are
    never compared with each other. NULL and empty texts have fingerprint 0
    and are linked like any other. Repeated rows each get a result; a NULL
    doc_id is passed over when the least is taken, and component_id is NULL
    only if its whole component has no doc_id. An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    roots = connected_components(similar_links(nodes, max_distance), "a", "b")
    rooted = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        nodes["fingerprint"].alias("node"), F.coalesce("root", nodes["fingerprint"]).alias("root"), "least_id")
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(least, "root").select("node", "component_id")
    return prints.join(named, prints["fingerprint"] == named["node"]).select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the least doc_id among its near duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
