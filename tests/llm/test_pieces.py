"""Encoding by pieces that a worker keeps from one task to the next."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from voltaic.llm import pieces
from voltaic.llm.bpe import read_vocabulary
from voltaic.llm.token_store import library_encoder


def by_letters(texts):
    return np.array([ord(c) for text in texts for c in text], np.int32), np.array([len(text) for text in texts])


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    monkeypatch.setattr(pieces, "MOST_PIECES", 20)
    encode = pieces.PieceEncoder(by_letters)
    for k in range(12):
        texts = [f"w{k} x{k} and  the {n} of\n {n}{k}" for n in range(5)] + [None, ""]
        ids, offsets = encode(texts)
        assert ["".join(map(chr, ids[a:b])) for a, b in zip(offsets, offsets[1:])] == [text or "" for text in texts]
    assert len(encode.numbers) < 60


def test_a_worker_makes_things_once():
    made = []
    assert [pieces.kept_by_worker("test", lambda: made.append(1) or len(made)) for _ in range(3)] == [1, 1, 1]


def test_words_are_encoded_as_in_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    parts = [*" \n\t.,'!aAbsßé09½²​́漢😀ԀЖ\x00\x85", "'s", "'re", " the", "ing", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3_000)] + [None, ""]
    ids, offsets = pieces.PieceEncoder(library_encoder(read_vocabulary(path)))(texts)
    wanted = [encoding.ids for encoding in library.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == wanted
