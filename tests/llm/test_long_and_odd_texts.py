"""Texts that are very long or hold the signs that an operator uses itself; all input is made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from farebox.llm.catalog import tokenizer_file
from farebox.llm.chat_format import format_chats
from farebox.llm.piece_encoding import PieceEncoder
from farebox.llm.secret_scan import scan_secrets


def places(library, text: str, ids: list[int]) -> list[int]:
    """The source byte of each piece, worked out from the text."""
    source, found, at = text.encode(), [], -1  # the space before the text takes no source byte
    for i in ids:
        found.append(max(at, 0))
        for letter in "x" if library.is_byte(i) else library.id_to_piece(i):
            if letter == "▁":
                at += 1 if at < 0 else 3 if source[at : at + 3] == "▁".encode() else 1
            else:
                at += len(letter.encode()) if not library.is_byte(i) else 1
    return found


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_the_sign_for_spaces_in_a_text_reads_as_a_space():
    encoder, rng = PieceEncoder(tokenizer_file("piece_bpe_32k.model")), random.Random(1)
    texts = ["x ▁  y", "a▁b c", "▁", *("".join(rng.choices(["▁", " ", "a", "bc", "é", "\n", "word", "  ", "１"], k=rng.randrange(12))) for _ in range(5000))]
    for text, (ids, starts) in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.decoder.encode(text), text
        assert starts.tolist() == places(encoder.decoder, text, ids.tolist()), text


def test_a_long_list_of_hashes_is_scanned_in_one_go(spark):
    hashes = [hashlib.md5(str(k).encode()).hexdigest() for k in range(20_000)]
    row = scan_secrets(spark.createDataFrame([(1, " ".join(hashes), "x")], "doc_id long, text string, base string")).first()
    assert row["n_hex"] == len(hashes)
    assert row["spans"] == ",".join(f"hex:{33 * k}:{33 * k + 32}" for k in range(len(hashes)))


def test_a_long_conversation_and_its_snapshot(spark):
    rows = [(c, k, "user", str(k), "x") for c, n in ((1, 30_000), (2, 29_999)) for k in range(n)]
    found = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, prefixes string")).collect()
    assert [(row["conv_id"], row["n_turns"]) for row in found] == [(1, 30_000)]
