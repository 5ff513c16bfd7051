"""Word pieces against plain versions that work on one text or word list."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from genrelab.operators import wordpieces as wp
from genrelab.plans import inputs, wordpieces

SPECIAL = [wp.PAD, wp.UNKNOWN, wp.START, wp.END]


def plain_vocabulary(words, size):
    """Learns pieces by counting all pairs anew for each new piece."""
    rows = [[[c if i == 0 else "##" + c for i, c in enumerate(w)], n] for w, n in words.items()]
    pieces = SPECIAL + sorted({p for row, _ in rows for p in row})
    while len(pieces) < size:
        counts = Counter()
        for row, n in rows:
            for pair in zip(row, row[1:]):
                counts[pair] += n
        best = min(counts, key=lambda p: (-counts[p], p), default=None)
        if best is None or counts[best] < 2:
            break
        new = best[0] + best[1].removeprefix("##")
        for entry in rows:
            out = []
            for piece in entry[0]:
                if out and (out[-1], piece) == best:
                    out[-1] = new
                else:
                    out.append(piece)
            entry[0] = out
        if new not in pieces:
            pieces.append(new)
    return pieces


def learned(spark, words, **settings):
    return wp.learn_pieces(spark.createDataFrame(list(words.items()), "word string, n long"), **settings)


def test_small_example(spark):
    assert learned(spark, {"ab": 2, "abc": 1})[4:] == ["##b", "##c", "a", "ab"]
    assert learned(spark, {"x": 5}) == [*SPECIAL, "x"]


@pytest.mark.parametrize("most_runs", [wp.MOST_RUNS, 40, 1])
def test_equals_a_plain_trainer(spark, most_runs):
    text = ("the lantern orchard haunted haunting hunters hunted the banana bandana ananas aaaa aaaaa aaaaaaa anna nana "
            "the lanterns lantern orchards or chard char charred the then thence hence hen") * 3 + " unique uniquely abcabcabc bcabca cabcab 𝒳𝒴 𝒳𝒴z"
    words = Counter(wp.split_words(text))
    size = 60 if most_runs == 1 else 200
    assert learned(spark, words, size=size, most_runs=most_runs) == plain_vocabulary(words, size)


def test_film_texts(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    pieces = [r["token"] for r in wordpieces.learn_wordpieces(spark, base).orderBy("id").collect()]
    texts = [r["text"] for r in inputs.prepared(spark, base).select("text").collect()]
    words = Counter(w for t in texts for w in wp.split_words(t))
    assert pieces == plain_vocabulary(words, wp.VOCABULARY)
    trie = wp.PieceTrie({p: i for i, p in enumerate(pieces)})
    assert all(trie.unknown not in trie.cut(w) for w in words if len(w) <= wp.LONGEST_WORD)


PIECES = {p: i for i, p in enumerate([*SPECIAL, "haunt", "##ed", "##e", "h", "##a", "##aunt", "##u", "!", "e", "漢", "##!"])}


def plain_cut(word):
    out = []
    while word:
        start = "##" if out else ""
        best = max((p for p in PIECES if p not in SPECIAL and p.startswith("##") == bool(out) and word.startswith(p.removeprefix("##"))), key=len, default=None)
        if best is None:
            return [PIECES[wp.UNKNOWN]]
        out.append(PIECES[best])
        word = word[len(best) - len(start):]
    return out


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("haunted"), min_size=1, max_size=12))
def test_longest_match(word):
    assert wp.PieceTrie(PIECES).cut(word) == plain_cut(word)


def test_words_of_odd_texts():
    assert wp.split_words("Éa\tb�\x00c\x0bd  ΑΣ don't $5 €5 漢字x ½") == ["ea", "bcd", "ασ", "don", "'", "t", "$", "5", "€5", "漢", "字", "x", "½"]


def test_encoding_by_hand(spark):
    films = spark.createDataFrame([(1, "HAUNTÉD!"), (2, None), (3, "e " * 90), (4, "h" * 101), (5, "z haunt")], "id int, text string")
    rows = {r["id"]: r for r in wp.encode_pieces(films, PIECES).collect()}
    start, end, unknown = PIECES[wp.START], PIECES[wp.END], PIECES[wp.UNKNOWN]
    ids = {i: [x for x, m in zip(r["input_ids"], r["attention_mask"]) if m] for i, r in rows.items()}
    assert ids == {1: [start, PIECES["haunt"], PIECES["##ed"], PIECES["!"], end], 2: [start, end], 3: [start, *[PIECES["e"]] * 62, end],
                   4: [start, unknown, end], 5: [start, unknown, PIECES["haunt"], end]}
    assert all(len(r["input_ids"]) == len(r["attention_mask"]) == 64 and sum(r["input_ids"][len(ids[i]):]) == 0 for i, r in rows.items())


def test_stored_vocabulary_covers_films(spark, data_dir):
    rows = wordpieces.encode_wordpieces(spark, f"{data_dir}/sf0.001").collect()
    assert rows and all(r["input_ids"][0] == 101 and 102 in r["input_ids"] and len(r["input_ids"]) == 64 for r in rows)
