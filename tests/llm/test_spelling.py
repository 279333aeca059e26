"""Spelling variants against a comparison of all words. Words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from lakesift.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(texts):
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w)
                     for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {w: min(found, key=lambda v: (-words[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in form.items() if words[v] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def _found(documents, texts):
    rows = spelling.spelling_variants(documents(list(enumerate(texts)))).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


def test_variants_equal_comparison_of_all_words(documents):
    draw = random.Random(5)
    words = ["".join(draw.choice("abé") for _ in range(draw.randrange(5, 9))) for _ in range(150)]
    texts = [" ".join(f"{w} " * draw.choice([1, 5, 30, 200, 1000]) for w in draw.sample(words, 40)) for _ in range(5)]
    texts += ["banane " * 5 + "Banana " * 40 + "bananas " * 300]
    expected = _plain(texts)
    assert any(v[0] and v[1] != v[0] for v in expected.values())
    assert _found(documents, texts) == expected


def test_odd_texts(documents):
    long_word = "xyz" * 3_000
    texts = [None, "", "…", "Étoile étoile ETOILE" * 9, *[f"{long_word} {long_word[1:]}\x00short"] * 6, "Banana-banan a" * 7]
    assert _found(documents, texts) == _plain(texts)
    assert _found(documents, []) == {}


def test_neighbours_are_listed_once_and_whole():
    words = ["aabbcc", "q", "zzzzzzz"]
    reduced = spelling.ReducedWords(words)
    symbols = range(1, spelling.SYMBOLS + 1)
    code = lambda s: sum(c * pow(spelling.BASE, i, 1 << 64) for i, c in enumerate(s)) % (1 << 64)
    listed = sorted((int(w), int(c)) for of, codes in reduced.neighbours() for w, c in zip(of, codes))
    expected = []
    for n, word in enumerate(words):
        own = [int(s) for s in reduced.symbols[reduced.word == n]]
        near = {tuple(own)} | {tuple(own[:i] + own[i + 1:]) for i in range(len(own))}
        near |= {tuple(own[:i] + [c] + own[i + k:]) for i in range(len(own) + 1) for c in symbols for k in (0, 1)}
        expected += [(n, code(s)) for s in near]
    assert listed == sorted(expected)
