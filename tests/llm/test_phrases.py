"""Phrases against a plain count, and the exactness of the filters behind them."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import phrases
from ridelake.llm.phrase_filter import Packing, PhraseFilter


def plain_phrases(documents, minimum, limit):
    """Every phrase counted one by one, and every rule applied as it reads."""
    counts, totals = Counter(), Counter()
    for text, lang in documents:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    common = {p: a for p, a in counts.items() if len(p) > 2 and a >= minimum}
    hidden = {(p[0], *p[i:j]) for p, a in common.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    rows = []
    for phrase, a in common.items():
        if phrase not in hidden:
            lang, words = phrase[0], phrase[1:]
            score, _, left, right = min((1000 * a * totals[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k,
                                         counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words)))
            rows.append((lang, -score, -a, " ".join(words).encode(), left, right, totals[lang]))
    found, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= limit:
            found.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return found


def made_documents():
    """Random words with fixed phrases among them, in two languages that share words; odd and long texts."""
    rng = random.Random(8)
    words = [*"abcdefghij", "é", "東京", "\x01", "a\x01", "it's", " "]
    texts = [(rng.choice([" ", "  ", "\t", ". ", "\n"]).join(
        rng.choice([*words, "New York City", "New York", "f f f"]) for _ in range(rng.randrange(60))), rng.choice(["x", "y", None]))
        for _ in range(300)]
    return [*texts, (None, "x"), ("", None), ("...", "z"), ("new york city " * 3000, "x"), *texts[:20]]


@pytest.mark.parametrize("segment_words, share_rows, block_bytes", [(1 << 22, 1 << 20, 1 << 24), (2000, 50, 1)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, segment_words, share_rows, block_bytes):
    monkeypatch.setattr(phrases, "SHARE_ROWS", share_rows)
    documents = made_documents()
    table = spark.createDataFrame([(t, lang, 0, "x") for t, lang in documents], "text string, lang string, count int, word string")
    found = phrases.mine_phrases(table.repartition(5), minimum=6, per_language=150, segment_words=segment_words,
                                 block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == sorted(plain_phrases(documents, 6, 150))


def test_phrases_of_given_documents(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = phrases.run_phrases(spark, odd_dir).collect()
    expected = plain_phrases([(r.text, r.lang) for r in table.select("text", "lang").collect()], 100, 2000)
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_texts_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert phrases.mine_phrases(spark.createDataFrame([(None, None)], "text string, lang string")).collect() == []


@pytest.mark.parametrize("word_bits", [1, 7, 16, 22, 33, 64])
@pytest.mark.parametrize("length", [2, 3, 5])
def test_filters_lose_nothing(word_bits, length):
    rng = np.random.default_rng(word_bits)
    packing = Packing(length, word_bits)
    grams = rng.integers(0, min(1 << word_bits, 6), (900, length)).astype(np.uint64) << np.uint64(max(0, word_bits - 3))
    grams &= np.uint64((1 << word_bits) - 1)
    parts = [PhraseFilter.of(packing, packing.pack(list(part.T))) for part in np.split(grams, 3)]
    bits = min(3, packing.width)
    sent = [[(s, len(f.counts), f.to_bytes(bits)) for s, f in part.segments(bits)] for part in parts]
    found = Counter()
    for segment in {s for part in sent for s, *_ in part}:
        merged = PhraseFilter.merged([PhraseFilter.from_bytes(packing, bits, s, n, data)
                                      for part in sent for s, n, data in part if s == segment])
        found.update(dict(zip(zip(*(c.tolist() for c in packing.unpack(merged.limbs))), merged.counts.tolist())))
    assert found == Counter(map(tuple, grams.tolist()))
