"""Token ids against the tokenizers library; packing and the token store by exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm.bpe_automaton import MergeAutomaton, encode_and_decode, load_tokenizer
from tidewater.llm.byte_bpe import encode_document, load_encoder
from tidewater.llm.common import tokenizer_file
from tidewater.llm.packing import pack_documents
from tidewater.llm.token_store import read_token_store, write_token_store

BYTES, WORDS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, ids string, window int"
rng = random.Random(4)
# Texts made up to be odd: nulls, runs, marks inside text, rare letters and spaces.
ODD = [
    None, "", " ", "a", "aaaa aaaaa aaaaaaa", "we'll DON'T 's", "x<|endoftext|>y <|startoftext|>", "ΑΣ ΣΑΣ İstanbul é É", "a\x1cb\x1fc\x85d　e",
    "12 345 ½ ३", "!!??...---", "日本語 👩‍👩‍👧 ok", "x" * 300, "  two   spaces \n\n \t end  ", " ".join(str(rng.random()) for _ in range(9000)),
]
ODD += ["".join(rng.choices("abcdehinorst' .1É,", k=50)) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(ODD)], SCHEMA).repartition(4)


def library_ids(path):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in ODD], add_special_tokens=False)]


def test_byte_level_ids_equal_the_library():
    encoder = load_encoder(BYTES)
    assert [encode_document(encoder, t, 0).tolist() for t in ODD] == [[*ids, 0] for ids in library_ids(BYTES)]


def test_automaton_equals_the_library_both_ways(docs):
    library, ids = Tokenizer.from_file(WORDS), library_ids(WORDS)
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in encode_and_decode(docs, WORDS).collect()}
    assert got == {i: (x, library.decode(x, skip_special_tokens=False)) for i, x in enumerate(ids)}
    assert encode_and_decode(docs.where("false"), WORDS).count() == 0


def test_automaton_follows_merge_priority():
    merges = [("a", "b"), ("b", "c"), ("a", "a"), ("ab", "c"), ("aa", "b")]
    tokens = ["a", "b", "c", "ab", "bc", "aa", "abc", "aab"]
    automaton = MergeAutomaton({t: i for i, t in enumerate(tokens)}, merges)

    def merged(word):  # the rules, applied one after another
        parts = list(word)
        while found := min(((merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges), default=None):
            parts[found[1] : found[1] + 2] = ["".join(merges[found[0]])]
        return parts

    for size in range(1, 8):
        for _ in range(60):
            word = "".join(rng.choices("abc", k=size))
            assert [tokens[i] for i in automaton.encode(word)] == merged(word), word
    with pytest.raises(ValueError, match="cannot spell"):
        automaton.encode("ax")


def test_words_are_remembered_within_bounds(monkeypatch):
    from tidewater.llm import bpe_automaton

    monkeypatch.setattr(bpe_automaton, "_REMEMBER", 3)
    words = bpe_automaton.WordTokenizer(WORDS)
    assert words.encode(ODD[14]) == load_tokenizer(WORDS).encode(ODD[14])
    assert len(words.known) <= 3 + 1


def test_packed_pieces_cover_every_id_once(docs):
    pieces = pack_documents(docs, BYTES, windows=(16, 32, 64), step_tokens=128, pool=20).collect()
    encoder = load_encoder(BYTES)
    ids = {i: encode_document(encoder, t, 0) for i, t in enumerate(ODD)}
    rebuilt = {i: b"" for i in ids}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(rebuilt[p.doc_id]) and p.length * 4 == len(p.ids) and p.doc_tokens == len(ids[p.doc_id])
        rebuilt[p.doc_id] += bytes(p.ids)
    assert rebuilt == {i: x.tobytes() for i, x in ids.items()}
    sequences, steps = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, (0, 0))[0]
        sequences[p.sequence_id] = p.offset + p.length, p.window
        steps.setdefault((p.step_id, p.window), set()).add(p.sequence_id)
    assert all(size <= window for size, window in sequences.values())
    assert sum(size < window for size, window in sequences.values()) <= 4  # one for each partition
    assert all(len(s) * window <= 128 for (_, window), s in steps.items()) and len({s for s, _ in steps}) == len(steps)
    assert pack_documents(docs.where("false"), BYTES).count() == 0


def test_token_store_round_trip(spark, docs, scratch):
    write_token_store(docs, f"{scratch}/store", BYTES, block_bytes=2000)
    encoder, start = load_encoder(BYTES), 0
    rows = {r.doc_id: r for r in read_token_store(spark, f"{scratch}/store").collect()}
    for i, text in enumerate(ODD):
        ids = encode_document(encoder, text, 0)
        assert (rows[i].start, rows[i].n_tokens, zlib.crc32(rows[i].ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    some = read_token_store(spark, f"{scratch}/store", "first_doc_id <= 40 and last_doc_id >= 40")
    assert some.where("doc_id = 40").count() == 1 and some.count() < len(ODD)


def test_token_store_of_few_or_repeated_documents(spark, scratch):
    rows = [(7, "b", "", 0), (7, "a", "", 0), (None, None, "", 0)]
    write_token_store(spark.createDataFrame(rows, SCHEMA), f"{scratch}/few", BYTES)
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in read_token_store(spark, f"{scratch}/few").collect()) == [(0, None, 1), (1, 7, 2), (3, 7, 2)]
    write_token_store(spark.createDataFrame([], SCHEMA), f"{scratch}/none", BYTES)
    assert read_token_store(spark, f"{scratch}/none").count() == 0
    assert os.environ["TOKENIZER_DIR"] in BYTES
