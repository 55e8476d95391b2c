"""Packing against the tokenizers library and against every possible choice of cuts."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from tierflow.llm import packing


def test_pieces_give_the_ids_of_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pick = random.Random(1)
    # Random characters made up for the test: capitals, marks that combine, odd white space, letters with a rare lower case.
    signs = "aAbZ'stdmrevl 109.,!?<|>\n\t\r éÉßİıŒƦ×中。ぁア한ЖªΣσς́\u0085 \x1c’“…"
    texts = ["".join(pick.choices(signs[: pick.choice((24, 38, len(signs)))], k=pick.randrange(60))) for _ in range(3000)]
    texts += ["a<|endoftext|>b", "<|ENDOFTEXT|>", "", "Don't STOP. It's 3.14!\nYes"]
    found = packing.PieceEncoder(tokenizer).encode([*texts, None])
    want = [x.ids for x in tokenizer.encode_batch([*texts, ""], add_special_tokens=False)]
    assert [ids.tolist() for ids, _ in found] == want


def test_sentence_ends_are_told_from_decimal_points():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    (_, ends), = packing.PieceEncoder(tokenizer).encode(["Pi is 3.14 here. Yes"])
    assert ends.tolist() == [len(tokenizer.encode("Pi is 3.14 here.", add_special_tokens=False).ids)]


def test_no_other_choice_of_cuts_is_cheaper():
    pick, length = random.Random(2), 8

    def cost(cuts, penalty):
        sizes = [b - a for a, b in itertools.pairwise(cuts)]
        if max(sizes) > length:
            return float("inf")
        return sum((0 if n & (n - 1) == 0 else length - n) + packing.WINDOW for n in sizes) + sum(penalty[c] for c in cuts[1:])

    for _ in range(60):
        positions = np.cumsum([0, *(pick.randint(1, length) for _ in range(pick.randint(1, 9)))])
        penalties = np.array([pick.choice((0.0, 2.0, 12.0)) for _ in positions])
        penalty = dict(zip(positions.tolist(), penalties.tolist(), strict=True))
        inner = positions[1:-1].tolist()
        every = ([0, *some, int(positions[-1])] for n in range(len(inner) + 1) for some in itertools.combinations(inner, n))
        assert cost(packing.choose_cuts(positions, penalties, length).tolist(), penalty) == min(cost(x, penalty) for x in every)
