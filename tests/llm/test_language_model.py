"""The language model on texts that it did not learn from."""

from __future__ import annotations

import random

import numpy as np

from tierflow.llm import language_model


def test_held_out_texts_score_better_than_by_word_frequencies(spark):
    """Each word is followed by one of three others, which word frequencies can't tell."""
    pick = random.Random(4)
    words = [f"w{i}{pick.choice(['ing', 'ed', 'ly', 'er'])}" for i in range(200)]
    follow = {w: pick.sample(words, 3) for w in words}
    rows = []
    for i in range(300):
        text = [pick.choice(words)]
        while len(text) < 100:
            text.append(pick.choice(follow[text[-1]]))
        rows.append((i, " ".join(text), i % 5 > 0))
    scores = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()
    held_out = [r for r in scores if r.doc_id % 5 == 0]
    assert len(held_out) == 60
    assert all(r.score > r.base_score + 0.5 * r.n_tokens for r in held_out)


def test_softmax_learns_which_outcome_follows_a_feature():
    """Without any counts of word runs, the weights alone tell the outcomes of two features apart."""
    rows = np.tile(np.array([[1], [2]], np.uint16), (2000, 1))
    right = np.tile(np.array([3, 5], np.uint8), 2000)
    usual = np.zeros((1, 8), np.float32)
    trainer = language_model.Trainer(4, 8)
    for _ in range(60):
        trainer.learn(rows, right, usual, np.zeros(len(rows), np.int64))
    odds = language_model.class_odds(trainer.weights, rows[:2], usual[[0, 0]])
    assert odds.argmax(1).tolist() == [3, 5]
    assert np.allclose(np.exp(odds).sum(1), 1, atol=1e-5)
