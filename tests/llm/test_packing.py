import os
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from genrelab.llm import packing


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=120))
def test_groups_pack_like_single_items(lengths):
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [(r, i) for i, r in enumerate(room) if r >= length]
        if fits:
            room[min(fits)[1]] -= length
        else:
            room.append(40 - length)
    used = Counter()
    for length, _, n, first, offset in packing.best_fit_decreasing(Counter(lengths), 40):
        for b in range(first, first + n):
            assert used[b] == offset
            used[b] += length
    assert sorted(used.values()) == sorted(40 - r for r in room)


def test_odd_rows_round_trip(odd_docs, no_docs):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.token_pieces(odd_docs, path, capacity=100)
    packed = packing.pack(pieces, capacity=100).toPandas()
    bins = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (bins["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert bins["length"].sum().max() <= 100
    text = odd_docs.where("doc_id = 5").first().text
    mine = packed[packed.doc_id == 5].sort_values("piece")
    ids = np.frombuffer(b"".join(mine.ids), "<u4").tolist()
    assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert packing.packed_layout(no_docs).count() == 0
    crc = packing.packed_layout(odd_docs.where("doc_id = 2")).first().ids_crc32
    assert crc == zlib.crc32(np.array([1], "<u4").tobytes())


def test_pieces_without_a_place(spark):
    pieces = spark.createDataFrame([(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)], "doc_id long, piece int, length long")
    assert {r.doc_id: r.sequence_id for r in packing.pack(pieces, 10).collect()} == {1: None, 2: None, 3: None, 4: 0}


def test_words_with_marks_match_the_tokenizer():
    texts = ["Don't STOP, we'll... a.b,c. İstanbul ΑΣ. 12,5.  é", "", ".,.", "<|endoftext|>x"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert packing.WordTokenizer(path).encode(texts) == [np.array(f.ids, "<u4").tobytes() for f in found]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("aAbzé.,'’s3 \n\x1c\x1f\x85\xa0\u2003\u200bİßΣςǅª²漢한\u1112\u1161\u0301e<|>")), max_size=30), max_size=4))
def test_odd_characters_match_the_tokenizer(texts):
    words = packing.word_tokenizer(packing.default_tokenizer())
    found = words.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert words.encode(texts) == [np.array(f.ids, "<u4").tobytes() for f in found]


def test_columns_with_any_name_stay(spark):
    pieces = spark.createDataFrame([(1, 0, 4, "x", "y")], ["doc_id", "piece", "length", "a.b", "row"])
    assert packing.pack(pieces, 10).first().asDict() == {"doc_id": 1, "piece": 0, "length": 4, "a.b": "x", "row": "y", "sequence_id": 0, "offset": 0}
