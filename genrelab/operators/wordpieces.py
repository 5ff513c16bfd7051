"""Word pieces: words without case and accents, cut into the longest pieces of a vocabulary, and the learning of one.

A piece that continues a word is written with ## in front.
"""

import heapq
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

PAD, UNKNOWN, START, END = "[PAD]", "[UNK]", "[CLS]", "[SEP]"
LONGEST_WORD = 100
VOCABULARY = 30_522
MOST_RUNS = 200_000  # runs of pieces that one step of learning takes to the Spark driver


class _Letters(dict):
    """What each character of a decomposed text becomes: its lower case, a word of its own, a space or nothing."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        kind = unicodedata.category(char)
        if char in "\t\n\r" or kind[0] == "Z":
            plain = " "
        elif kind[0] == "C" or kind == "Mn" or char == "�":
            plain = ""
        elif kind[0] == "P" or (kind[0] == "S" and code < 128) or unicodedata.name(char, "").startswith(("CJK UNIFIED IDEO", "CJK COMPATIBILITY IDEO")):
            plain = f" {char} "
        else:
            plain = char.lower()
        self[code] = plain
        return plain


_LETTERS = _Letters()


def split_words(text: str) -> list[str]:
    """The words of a text. Punctuation marks, ASCII symbols and CJK ideographs are words of their own."""
    return unicodedata.normalize("NFD", text).translate(_LETTERS).split()


class PieceTrie:
    """Finds the longest piece at any place of a word by walking its letters."""

    def __init__(self, ids: dict[str, int]):
        self.unknown, self.first, self.further = ids[UNKNOWN], {}, {}
        self.known: dict[str, list[int]] = {}
        for piece, number in ids.items():
            node = self.first
            if piece.startswith("##") and len(piece) > 2:
                node, piece = self.further, piece[2:]
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = number

    def cut(self, word: str) -> list[int]:
        """The ids of a word's pieces; unknown alone, if no piece fits somewhere or the word is too long."""
        found, at, node = [], 0, self.first
        while at < len(word) <= LONGEST_WORD:
            best = None
            for i in range(at, len(word)):
                node = node.get(word[i])
                if node is None:
                    break
                if "" in node:
                    best, end = node[""], i + 1
            if best is None:
                break
            found.append(best)
            at, node = end, self.further
        return found if at == len(word) else [self.unknown]

    def encode(self, text: str) -> list[int]:
        if len(self.known) > 100_000:  # bounds the memory; frequent words are soon known again
            self.known.clear()
        ids = []
        for word in split_words(text):
            if word not in self.known:
                self.known[word] = self.cut(word)
            ids += self.known[word]
        return ids


def vocabulary_ids(vocabulary: DataFrame) -> dict[str, int]:
    """piece -> id of a vocabulary (token, token_id), whose size is a setting."""
    return {r["token"]: r["token_id"] for r in vocabulary.select("token", "token_id").collect()}


def encode_pieces(df: DataFrame, ids: dict[str, int], text: str = "text", length: int = 64, whole_words: bool = False) -> DataFrame:
    """Adds input_ids: start, the text's first pieces, end, and padding up to length; and attention_mask, 1 up to the end.

    With whole_words, a word that doesn't fit is left out rather than cut. A
    NULL text is empty.
    """
    further = {i for piece, i in ids.items() if piece.startswith("##") and len(piece) > 2} if whole_words else set()

    def cut(found: list[int]) -> list[int]:
        end = length - 2
        while end and len(found) > end and found[end] in further:
            end -= 1
        return found[:end]

    @F.pandas_udf("array<int>")
    def pieces(texts: pd.Series) -> pd.Series:
        trie = PieceTrie(ids)
        return texts.map(lambda t: [ids[START], *cut(trie.encode(t or "")), ids[END]])

    found = df.withColumn("input_ids", pieces(F.col(text)))
    filled = F.size("input_ids")
    pad = lambda value, n: F.array_repeat(F.lit(value).cast("int"), n)
    return found.withColumn("attention_mask", F.concat(pad(1, filled), pad(0, length - filled))).withColumn(
        "input_ids", F.concat("input_ids", pad(ids[PAD], length - filled)))


def word_counts(texts: DataFrame, text: Column) -> DataFrame:
    """(word, n): how often each word occurs."""
    @F.pandas_udf("string")
    def plain(values: pd.Series) -> pd.Series:
        return values.map(lambda t: " ".join(split_words(t or "")))

    words = texts.select(F.explode(F.split(plain(text), " ")).alias("word"))
    return words.where("word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def joined(left: str, right: str) -> str:
    return left + right.removeprefix("##")


def join_pairs(pieces: list[str], order: dict[tuple[str, str], int]) -> list[str]:
    """The pieces after each pair of order, one pair after the other, has been joined from left to right."""
    done = -1
    while True:
        step = min((i for i in map(order.get, zip(pieces, pieces[1:])) if i is not None and i > done), default=None)
        if step is None:
            return pieces
        done, out, i = step, [], 0
        while i < len(pieces):
            if i + 1 < len(pieces) and order.get((pieces[i], pieces[i + 1])) == step:
                out.append(joined(pieces[i], pieces[i + 1]))
                i += 2
            else:
                out.append(pieces[i])
                i += 1
        pieces = out


def best_pairs(runs: list[tuple[list[str], int]], least: int, most: int, made: set[str]) -> list[tuple[str, str]]:
    """The pairs to join, best first, until none occurs `least` times or `most` new pieces are made.

    runs are rows of pieces and how often they occur. Ends early with a pair
    that makes a piece again, since that can raise the counts of pairs
    outside the runs. New pieces are added to made.
    """
    runs, counts, holders = [[list(pieces), n] for pieces, n in runs], Counter(), defaultdict(set)
    for i, (pieces, n) in enumerate(runs):
        for pair in zip(pieces, pieces[1:]):
            counts[pair] += n
            holders[pair].add(i)
    heap = [(-n, *pair) for pair, n in counts.items() if n >= least]
    heapq.heapify(heap)
    order = []
    while heap and most > 0:
        n, left, right = heapq.heappop(heap)
        pair = (left, right)
        if -n != counts[pair]:
            continue  # an entry from before the count changed
        order.append(pair)
        changed = set()
        for i in holders.pop(pair):
            pieces, n = runs[i]
            now = join_pairs(pieces, {pair: 0})
            for sign, row in ((-n, pieces), (n, now)):
                for near in zip(row, row[1:]):
                    counts[near] += sign
                    changed.add(near)
                    if sign > 0:
                        holders[near].add(i)
            runs[i][0] = now
        for near in changed:
            if counts[near] >= least:
                heapq.heappush(heap, (-counts[near], *near))
        piece = joined(left, right)
        if piece in made:
            break
        made.add(piece)
        most -= 1
    return order


def _frequent_runs(words: DataFrame, frequent: set[tuple[str, str]]) -> DataFrame:
    """(run, n): the parts of words in which all neighbours are frequent pairs."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            runs = []
            for pieces, n in zip(frame["pieces"], frame["n"]):
                start = 0
                for i in range(1, len(pieces) + 1):
                    if i == len(pieces) or (pieces[i - 1], pieces[i]) not in frequent:
                        if i - start > 1:
                            runs.append((list(pieces[start:i]), n))
                        start = i
            yield pd.DataFrame(runs, columns=["run", "n"])

    return words.select("pieces", "n").mapInPandas(cut, "run array<string>, n long").groupBy("run").agg(F.sum("n").alias("n"))


def learn_pieces(counts: DataFrame, size: int = VOCABULARY, most_runs: int = MOST_RUNS) -> list[str]:
    """The vocabulary learned from words (word, n), in the order of its ids.

    Four special tokens and all single letters come first. Then the pair of
    neighbouring pieces that occurs most often becomes a piece, again and
    again, until the vocabulary is full or no pair occurs twice; ties go to
    the pair that sorts first.

    The words stay in Spark. Joining a pair can't make other known pairs more
    frequent, so as long as pairs with `least` occurrences are left, only runs
    of such pairs matter. These are few and shared by many words; `least` is
    chosen so that no more than most_runs go to the driver, which then finds
    many pairs in one step.
    """
    work_dir(counts.sparkSession)  # makes sure checkpoints have a home
    letters = F.transform(F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0)), lambda c, i: F.when(i == 0, c).otherwise(F.concat(F.lit("##"), c)))
    words = counts.select(letters.alias("pieces"), "n").checkpoint()
    single = sorted(r["piece"] for r in words.select(F.explode("pieces").alias("piece")).distinct().collect())
    vocabulary = dict.fromkeys([PAD, UNKNOWN, START, END, *single])
    least = 2
    while len(vocabulary) < size:
        pair = F.transform(F.slice("pieces", 1, F.size("pieces") - 1), lambda p, i: F.struct(p.alias("left"), F.get("pieces", i + 1).alias("right")))
        pairs = words.where(F.size("pieces") > 1).select(F.explode(pair).alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n")).checkpoint()
        highest = pairs.agg(F.max("n")).first()[0] or 0
        if highest < 2:
            break
        least = max(2, min(least, highest) // 64)
        room = size - len(vocabulary)
        while True:
            frequent = pairs.where(F.col("n") >= least)
            if frequent.count() <= most_runs:
                runs = _frequent_runs(words, {tuple(r["pair"]) for r in frequent.collect()}).checkpoint()
                if runs.count() <= most_runs:
                    break
            if least == highest:  # too many ties: the first of them alone
                best = pairs.orderBy(F.desc("n"), "pair").first()["pair"]
                runs, room = _frequent_runs(words, {tuple(best)}).checkpoint(), 1
                break
            least = min(highest, least * 4)
        made = set(vocabulary)
        order = best_pairs([(r["run"], r["n"]) for r in runs.collect()], least, room, made)
        vocabulary |= dict.fromkeys(joined(*p) for p in order)
        steps = {}
        for i, p in enumerate(order):
            steps.setdefault(p, i)

        @F.pandas_udf("array<string>")
        def joined_up(pieces: pd.Series) -> pd.Series:
            return pieces.map(lambda p: join_pairs(list(p), steps))

        words = words.select(joined_up("pieces").alias("pieces"), "n").checkpoint()
    return list(vocabulary)
