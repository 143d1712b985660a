"""Text operators against brute force, library results and odd rows.

All texts, secrets and chats here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
from collections import Counter

import numpy as np
import pytest

from farebox.llm import chat_format, decontamination, exact_dedup, license_scan, ngram_join, piece_encoding, quality_model, secret_scan, substring_dedup, token_files
from farebox.llm.catalog import tokenizer_file

WORDS = [f"w{k}x" for k in range(400)]


def words(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


PASSAGE = words(99, 60)
TEXTS = [
    (1, words(1, 120)), (2, words(1, 120)), (3, words(1, 120).upper()), (4, words(1, 117) + " changed near end"), (5, None), (6, ""), (7, " \n "), (8, "one two"),
    (9, "One  Two"), (10, words(10, 50) + "\n" + PASSAGE), (11, PASSAGE + "  " + words(11, 40)), (12, "same " * 90), (13, "É ünï 日本 \t x" * 9), (14, words(14, 30_000)),
    (15, "x" * 3000), (16, "cc-BY. All rights\nreserved, cc by; GENERAL public license"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns named like the operators' own."""
    rows = [(i, t, "a", 1, "b") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n long, component_id string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs, empty):
    found, sizes = by_id(exact_dedup.exact_duplicates(docs)), Counter(lowered(t) for _, t in TEXTS)
    last = {lowered(t): i for i, t in TEXTS}
    for i, t in TEXTS:
        r = found[i]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (last[lowered(t)], sizes[lowered(t)], last[lowered(t)] == i)
        assert r["text_sha256"] == hashlib.sha256(lowered(t).encode()).hexdigest()
    assert exact_dedup.drop_copies(docs).columns == docs.columns and exact_dedup.drop_copies(docs).count() == len(sizes)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert exact_dedup.exact_duplicates(docs.union(docs)).where("group_size >= 2").count() == 2 * len(TEXTS)


def test_near_duplicates(docs, empty):
    found = by_id(ngram_join.near_duplicates(docs))
    sets = {}
    for i, t in TEXTS:
        w = lowered(t).encode().split()
        sets[i] = {tuple(w)} if 0 < len(w) < 5 else {tuple(w[k : k + 5]) for k in range(len(w) - 4)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b] = group[a] = min(group[a], group[b])
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert group[4] == 1 and ngram_join.keep_one_of_each(docs).count() == len(set(group.values()))
    assert ngram_join.near_duplicates(empty).count() == 0


def test_repeated_passages(docs, empty):
    found = by_id(substring_dedup.remove_repeats(docs))
    split = {i: (t or "").encode().split() for i, t in TEXTS}
    seen = Counter(tuple(w[k : k + 35]) for w in split.values() for k in range(len(w) - 34))
    for i, w in split.items():
        keep = [True] * len(w)
        for k in range(len(w) - 34):
            if seen[tuple(w[k : k + 35])] > 1:
                keep[k : k + 35] = [False] * 35
        assert (found[i]["n_words"], found[i]["kept"]) == (len(w), b" ".join(x for x, y in zip(w, keep) if y).decode())
    assert found[10]["n_removed"] == 60 and substring_dedup.remove_repeats(empty).count() == 0


def test_piece_encoding(docs, empty):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library, found = SentencePieceProcessor(model_proto=model), by_id(piece_encoding.encode_pieces(docs, model))
    for i, t in TEXTS:
        ids = library.encode(t or "")
        assert found[i]["ids"] == ids and found[i]["decoded"] == library.decode(ids)
        source, starts = (t or "").encode(), [*found[i]["starts"], len((t or "").encode())]
        parts = [source[a:b] for a, b in zip(starts[:-1], starts[1:])]
        assert b"".join(parts) == source
        for piece, part in zip(ids, parts):
            shown = library.id_to_piece(piece).replace("▁", " ")
            assert library.is_byte(piece) or shown.strip() == part.decode().strip()
    assert piece_encoding.encode_pieces(empty, model).count() == 0


def test_character_map_against_the_library():
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    library = SentencePieceNormalizer(rule_name="nfkc")
    compiled = ModelProto.FromString(library.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    own = piece_encoding.CharacterMap(compiled)
    for text in ("ｆｕｌｌ ①", "é ﬁne", "plain", "㍿ x"):
        normal, source = own.normalize(text)
        assert normal == library.normalize(text).replace("▁", " ").strip()
        assert len(source) == len(normal.encode()) + 1 and source[-1] == len(text.encode())


def test_token_files(spark, docs, empty):
    from tokenizers import Tokenizer

    text = tokenizer_file("word_bpe_49k.json").decode()
    library, path = Tokenizer.from_str(text), tempfile.mkdtemp(prefix="tokens-") + "/t"
    token_files.write_tokens(docs, text, path)
    found, start = by_id(token_files.read_tokens(spark, path)), 0
    for i, t in TEXTS:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(found[i]["tokens"], "<u4").tolist() == ids
        start += len(ids)
    token_files.write_tokens(empty, text, path + "-empty")
    assert token_files.read_tokens(spark, path + "-empty").count() == 0


def test_pair_grammar_round_trip():
    ids = np.random.default_rng(3).zipf(1.3, 50_000).clip(1, 900)
    ids[100:900] = 5
    sequence, rules = token_files.compress(ids, 1000)
    lengths = token_files.expansion_lengths(rules, 1000)
    assert len(sequence) < len(ids) and (token_files.expand(sequence, rules, 1000) == ids).all()
    for a, b in ((0, 1), (99, 905), (49_000, 50_000)):
        assert (token_files.tokens_between(sequence, rules, lengths, 1000, a, b) == ids[a:b]).all()


def test_long_repeats_become_one_id():
    ids = np.tile(np.arange(1, 513), 200)
    sequence, rules = token_files.compress(ids, 1000)
    assert len(sequence) <= 200 and (token_files.expand(sequence, rules, 1000) == ids).all()


def test_licenses(docs, empty):
    found = by_id(license_scan.scan_licenses(docs))
    r = found[16]
    assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (10, 4, 0, 7) and r["labels"] == "cc-by,gpl,reserved" and 0 < r["score"] <= 1
    assert (found[5]["n_words"], found[5]["first_word"], found[5]["labels"], found[5]["score"]) == (0, None, "", 0)
    assert license_scan.scan_licenses(empty).count() == 0


def test_secrets(spark, empty):
    key = "Zk3Qv9Lm2Xt7Rw5Hb8Nc4Jd6Pf1Gs0Ty"
    rows = [
        (1, f"é password = 'abcdefghijkl' token=short AKIA{'Q7' * 8} {'0a1b' * 5}"), (2, f"see {key} there"), (3, None),
        (4, "an ordinaryandverylongwordwithoutdigits"), (5, "token=secret:abcdefghijklmnop"),
    ]
    found = by_id(secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[1][c] for c in ("n_assign", "n_access", "n_hex")] == [1, 1, 1]
    assert found[1]["spans"] == "assign:2:26,access:40:60,hex:61:81"
    assert found[2]["spans"] == f"random:4:{4 + len(key)}"
    assert found[3]["spans"] == found[4]["spans"] == found[5]["spans"] == "" and found[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert secret_scan.scan_secrets(empty).count() == 0


def test_leaks_with_changed_numbers(spark, docs, empty):
    ask = "a train leaves with {} crates and drops {} crates at each of four stops before it comes back with {} crates in all"
    items = spark.createDataFrame([(1, ask.format(40, 5, 40)), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(1, "so " + ask.format(70, 9, 70) + " then"), (2, ask.format(70, 9, 71)), (3, ask.format(40, 5, 40)[:40]), (4, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(texts, items).collect()] == [(1, 1)]
    assert sorted(r["doc_id"] for r in decontamination.drop_leaks(texts, items).collect()) == [2, 3, 4]
    assert decontamination.find_leaks(docs, items).count() == decontamination.find_leaks(empty, items).count() == 0


def test_leaks_of_short_and_number_heavy_items(spark):
    asks = ["Compute 12 + 7 * 3 - 4", "Who was Ada Lovelace?", "Add 3 kg 5 kg 8 kg 13 kg and 21 kg", "pi", "Name 7 rivers in Peru and Chile", "?!"]
    items = spark.createDataFrame(list(enumerate(asks)), "item_id long, text string")
    rows = [(k, f"they were told to {ask} and so on") for k, ask in enumerate(asks)] + [(9, "Compute 11 + 6 * 3 - 4 or 3 kg, 5 kg and 8 kg")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["share"] for r in decontamination.find_leaks(texts, items).collect()}
    assert found == {(k, k): 1 for k in range(5)}
    assert sorted(r["doc_id"] for r in decontamination.drop_leaks(texts, items).collect()) == [5, 9]


def test_changed_numbers_are_found_beside_number_heavy_windows(spark):
    ask = "add up the numbers {} {} {} {} {} {} {} {} and then tell us what is left"
    items = spark.createDataFrame([(1, ask.format(*range(10, 18)))], "item_id long, text string")
    texts = spark.createDataFrame([(1, ask.format(*range(30, 38)))], "doc_id long, text string")
    assert [(r["doc_id"], r["share"]) for r in decontamination.find_leaks(texts, items).collect()] == [(1, 1)]


def test_copies_with_one_inconsistent_value_are_found(spark):
    ask = "a baker puts 40 rolls on each tray and sells {} of these rolls before noon so how many trays does the baker need for the rest of a long and busy day"
    items = spark.createDataFrame([(1, ask.format(40))], "item_id long, text string")
    texts = spark.createDataFrame([(1, ask.format(41)), (2, ask.format(41).replace("puts 40", "puts 39"))], "doc_id long, text string")
    assert [r["doc_id"] for r in decontamination.find_leaks(texts, items).collect()] == [1]


def test_quality_on_held_out_labels(spark, data_root, docs, empty):
    texts, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    machine = quality_model.train(texts, labels)
    tested = quality_model.score_quality(texts, machine).where("held_out").join(labels, "doc_id")
    assert tested.where("predicted = quality").count() >= 0.95 * tested.count() > 0
    assert all(0 <= r["score"] <= 1 for r in quality_model.score_quality(docs, machine).collect())
    assert quality_model.score_quality(empty, quality_model.train(empty, labels)).count() == 0


def test_pair_products_by_the_identity():
    rng = np.random.default_rng(1)
    machine = quality_model.FactorisationMachine(0.1, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.normal(size=(4, 6))
    pairs = [sum(row[a] * row[b] * machine.factors[a] @ machine.factors[b] for a in range(6) for b in range(a)) for row in x]
    assert np.allclose(machine.score(x), 1 / (1 + np.exp(-(0.1 + x @ machine.weights + pairs))))


def test_chats(spark):
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (2, 1, "bot", "yes"), (3, 0, "user", "hi"), (3, 1, "bot", "yes"), (4, None, None, None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.format_chats(chats).collect()}
    assert sorted(found) == [2, 4] and found[2]["n_turns"] == 2
    assert found[2]["rendered"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>bot\nyes<|im_end|>\n"
    assert chat_format.format_chats(chats.where("false")).count() == 0


def test_pipeline(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    left = corpus_pipeline.run(spark, folder)
    assert left.columns == ["doc_id", "ids", "starts"] and 0 < left.count() < spark.read.parquet(f"{folder}/documents.parquet").count()
