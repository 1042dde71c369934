"""Scores, mixing, packing, token files and quotations."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendwise.llm.mixing import curriculum, mixed_documents, word_count
from lendwise.llm.packing import pack, piece_lengths
from lendwise.llm.quality import score_quality
from lendwise.llm.quotations import link_quotations
from lendwise.llm.token_files import read_token_files, write_token_files
from lendwise.llm.tokenization import WordEncoder, read_tokenizer
from lendwise.llm.toxicity import letter_model, restore, score_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, position int"

#: Texts with uneven spacing, marks, contractions and a written-out special token.
ODD = [None, "", " ", "a  b", "x   y\n\n z \t q ", "it's 's don't", "é ́x", "a b  c",
       "<|endoftext|> a<|endoftext|>", "12 3,4 5", "\n\na b\n", "word " * 700, "One, two.\nThree... (four) it's, x²! a', 'b", "a. \0, b\0c \0",
       "Now. <|endoftext|>, <|startoftext|>.", "naïve, Ünder: 中文, ß; b\u0301. ok?!\nso"]


def frame(spark, rows):
    rows = [(i, text, lang, source, len(text or ""), 7, 7) for i, text, lang, source in rows]
    return spark.createDataFrame(rows, DOCS)


def plain_ids(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_encoder_gives_the_tokenizers_ids(monkeypatch):
    monkeypatch.setattr("lendwise.llm.tokenization.PIECE_CHARS", 100)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = WordEncoder(read_tokenizer(name))
        for text in ODD[1:]:
            assert encoder.encode(text).tolist() == plain_ids(name, text), (name, text)


def test_packing_round_trip(spark):
    docs = frame(spark, [(i, text, "en", "s") for i, text in enumerate(ODD)])
    rows = pack(docs, read_tokenizer("word_bpe_49k.json"), end_id=2, longest=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(ODD):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and r.offset == 0 for r in pieces)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == plain_ids("word_bpe_49k.json", text) + [2]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    assert piece_lengths(11, 4) == [4, 4, 2, 1]


def test_token_files_round_trip(spark):
    docs = frame(spark, [(9 * i % 101, text, "en", "s") for i, text in enumerate(ODD)]).repartition(3)
    files = write_token_files(docs, read_tokenizer("byte_bpe_50k.json"), end_id=0, length=16)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(files).collect()}
    start, want = 0, {}
    for doc_id, text in sorted((9 * i % 101, text) for i, text in enumerate(ODD)):
        ids = plain_ids("byte_bpe_50k.json", text) + [0]
        want[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 7)), "en", source) for i, source in
            enumerate([None] * 20 + ["a"] * 50 + ["b"] * 300 + ["c"] * 5)]
    plan = curriculum(frame(spark, rows)).collect()
    source = {i: s for i, _, _, s in rows}
    size = {s: sum(i % 7 for i in source if source[i] == s) for s in ("a", "b", "c", None)}
    total = sum(size.values())
    # a, c and the null source stop at twice their size, so b takes the rest.
    want = {s: 2.0 * size[s] for s in ("a", "c", None)}
    want["b"] = 1.5 * total - sum(want.values())
    for s in size:
        own = [r for r in plan if source[r.doc_id] == s]
        assert abs(own[0].target - want[s]) < 1e-6 and own[0].source_size == size[s]
        assert sum(r.taken for r in own) == int(want[s] + 1e-9)
    assert all(r.taken <= 2 * r.size and all(0 <= p.position <= 1 for p in r.positions) for r in plan)
    docs = frame(spark, rows)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(word_count(F.col("text")))).first()[0] == sum(r.taken for r in plan)


def made_up(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))


def test_quality_keeps_text_like_the_trusted(spark):
    rng = random.Random(1)
    good = [(i, made_up(rng, "abcd", 100), "en", "s") for i in range(80)]
    junk = [(100 + i, made_up(rng, "%$#x", 100), rng.choice(["en", "xx", None]), "s") for i in range(20)]
    odd = [(200, None, "en", "s"), (201, "", None, "s")]
    docs = frame(spark, good + junk + odd)
    trusted = spark.createDataFrame([(i,) for i in range(60)], "doc_id long")
    kept = {r.doc_id for r in score_quality(docs, trusted).where("kept").collect()}
    assert kept == {*range(80), 200, 201}
    assert score_quality(docs, trusted.limit(0)).where("kept").count() == 102


def test_toxicity_sees_through_spellings(spark):
    # The insults and their disguises are made up for this test.
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, made_up(rng, "aeioklmn", 30) + (" grumbler " if toxic else " ")
                     + made_up(rng, "aeioklmn", 30), "en", "s"))
        labels.append((i, int(toxic)))
    tests = ["you grumbler", "you grumb1er", "you g r u m b l e r", "you gruuuumbler", "you GRUMBLER!", "you gr.umbler",
             "you grummbler", "you there", "", None]
    rows += [(1000 + i, text, "en", "s") for i, text in enumerate(tests)]
    docs = frame(spark, rows)
    scores = score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r.score for r in scores.where("doc_id >= 1000").collect()}
    assert [got[1000 + i] >= 0.3 for i in range(len(tests))] == [True] * 7 + [False] * 3
    assert restore("gr.umb1er", letter_model(docs)) == "grumbler"


def test_quotations_rebuild_threads(spark):
    # These chat turns are made up for this test.
    rows = [(1, 0, "user", "Where is the map?"),
            (1, 1, "helper", "> Where is  the MAP?\nIn the hall."),
            (1, 2, "user", "> > Where is the map?\n> In the hall.\nThanks"),
            (1, 3, "user", "> nobody said this\nHello"),
            (2, 0, "user", None), (2, None, "user", "> In the hall.\nlost"), (2, 1, "user", "> In the hall.\nx")]
    got = {(r.conv_id, r.turn): (r.thread, r.depth, r.parent_turn, r.text) for r in
           link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {(1, 0): (0, 0, None, "Where is the map?"), (1, 1): (0, 1, 0, "In the hall."),
                   (1, 2): (0, 2, 1, "Thanks"), (1, 3): (3, 0, None, "Hello"), (2, 0): (0, 0, None, None),
                   (2, None): (None, 0, None, "lost"), (2, 1): (1, 0, None, "x")}


def test_quotations_wrapped_anew_and_common_phrases(spark, monkeypatch):
    # These chat turns are made up for this test.
    monkeypatch.setattr("lendwise.llm.quotations.STRETCH", 2)
    rows = [(0, "The reading room opens at nine. Bring\nyour card, please."), (1, "ok"),
            (2, "> The reading room opens\n> at nine. Bring your\n> card, please.\nThanks"), (3, "ok"), (4, "Bye"),
            (7, "> ok\nGood"), (8, "Milk\nBread"), (9, "> Bread\nNo"), (10, "> > ok\n>\n> Good\nFine")]
    frame = spark.createDataFrame([(1, turn, "user", text) for turn, text in rows],
                                  "conv_id long, turn long, role string, text string")
    got = {r.turn: r.parent_turn for r in link_quotations(frame).collect()}
    assert got == {0: None, 1: None, 2: 0, 3: None, 4: None, 7: 3, 8: None, 9: 8, 10: 7}


def test_long_threads_count_every_reply(spark):
    rows = [(1, i, "user", f"> Line {i - 1}.\nLine {i}.") for i in range(40)] + [(2, 0, "user", "Line 3.")]
    got = link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.thread, r.depth, r.turn) for r in got] == [(1, 0, i, i) for i in range(40)] + [(2, 0, 0, 0)]


def test_empty_tables(spark):
    empty = frame(spark, [])
    ids = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_quality(empty, ids).count() == 0
    assert score_toxicity(empty, ids).count() == 0
    assert curriculum(empty).count() == 0
    assert mixed_documents(empty).count() == 0
    assert pack(empty, read_tokenizer("word_bpe_49k.json"), 2).count() == 0
    assert read_token_files(write_token_files(empty, read_tokenizer("byte_bpe_50k.json"), 0)).count() == 0
    assert link_quotations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
