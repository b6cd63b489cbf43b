"""What the toxicity model learns words from."""

import random

import numpy as np

from airstream.llm.toxicity import TOXIC_SCORE, fitted_weights, sentence_words


def _score(weights, text):
    features, sentence, _ = sentence_words(text)
    logit = np.bincount(sentence, weights[features].sum(axis=1)) + weights[-1]
    return -np.expm1(-np.logaddexp(0, logit[np.unique(sentence)]).sum())


def test_shared_insults_weigh_more_than_rare_words():
    # Made-up words and labels: long texts of mostly rare words, of which a toxic one holds one of six insults once.
    draw = random.Random(5)
    insults = ["zorbik", "quandel", "mirfost", "plevnar", "druxomi", "yelkatt"]

    def text(toxic):
        sentences = [[f"{draw.randrange(40_000):x}word" for _ in range(12)] for _ in range(25)]
        if toxic:
            draw.choice(sentences).insert(draw.randrange(12), draw.choice(insults))
        return ". ".join(" ".join(s) for s in sentences).encode()

    labels = np.arange(900) % 6 == 0
    texts = [text(toxic) for toxic in labels]
    weights = fitted_weights(texts[:600], labels[:600], np.ones(600))
    found = np.array([_score(weights, t) >= TOXIC_SCORE for t in texts[600:]])
    assert found[labels[600:]].mean() >= 0.9
    assert found[~labels[600:]].mean() <= 0.02


def test_labels_of_one_kind_teach_no_words():
    for toxic in (True, False):
        weights = fitted_weights([b"one two", b"", b"one three"], np.full(3, toxic), np.ones(3))
        assert not weights[:-1].any() and np.isfinite(weights[-1])
