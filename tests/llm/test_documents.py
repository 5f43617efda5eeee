"""Operators on document texts, against brute force, round trips and held-out labels on rows made here."""

from __future__ import annotations

import base64
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ridelake.llm import jaccard, labelled, language, mixture, packing, quality, secret_scan, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
ODD_TEXTS = [None, "", " \n\t", "Word", "word", "ÄÖ ß x", "a b c d", "x" * 50_000, "é" * 300 + " 12 <|endoftext|> it's"]


def sentence(rng: random.Random, words: list[str], length: int) -> str:
    return " ".join(rng.choice(words) for _ in range(length))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with edited copies, repeated rows, odd texts, nulls, and a column that results also have."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 8))) for _ in range(3_000)]
    texts = list(ODD_TEXTS)
    for _ in range(25):
        base = sentence(rng, words, rng.choice([4, 6, 30, 200, 900])).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 60)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else "  ".join(copy))
    rows = [(i * 7 % 1009, text, None if i % 9 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "x")
            for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(5)


def test_near_duplicate_groups_equal_brute_force(docs):
    sets, parent = {}, {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        parent[row.doc_id] = row.doc_id
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    rows = jaccard.jaccard_groups(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), parent[i]) for i, s in sets.items()}


def test_tokens_equal_the_tokenizer_and_fill_sequences(docs):
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    pieces = packing.pack_pieces(packing.token_pieces(docs)).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found, sequences = defaultdict(dict), defaultdict(list)
    for piece in pieces:
        found[piece.doc_id][piece.start] = piece.tokens
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(found[doc_id][k] for k in sorted(found[doc_id])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_TOKEN]
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist()
        assert sum(n for _, n in parts) <= packing.SEQUENCE_TOKENS


def test_best_fit_takes_the_tightest_window():
    rng, rooms = random.Random(1), []
    lengths = np.array([rng.randint(1, 60) for _ in range(300)])
    window, _ = packing.best_fit(lengths, 64)
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [room for room in rooms if room >= lengths[i]]
        room = min(fitting, default=64)
        if fitting:
            rooms.remove(room)
        rooms.append(room - lengths[i])
    filled = np.bincount(window, lengths)
    assert sorted(64 - filled) == sorted(rooms)


def test_mixture_meets_targets(docs, spark):
    rows = mixture.mix_sources(docs, kept=("doc_id", "source", "text")).collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for row in rows:
        assert len(row.draws) <= 3
        taken[row.source] += len(row.draws) * len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
        target[row.source] = row.target
    assert all(abs(taken[s] - t) <= 0.03 * t for s, t in target.items())
    again = mixture.mix_sources(docs.repartition(2), kept=("doc_id", "source", "text")).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mixture.mix_sources(docs.limit(0)).count() == 0


def test_a_very_long_document_does_not_end_a_source_early(spark):
    rows = [(i, "w " * 40, "a") for i in range(600)] + [(600, "w " * 20_000, "a")] + [(700 + i, "w " * 40, "b") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(2):
        drawn = mixture.mix_sources(docs, kept=("doc_id", "source"), seed=seed).collect()
        for source in "ab":
            taken = sum(len(r.draws) * (20_000 if r.doc_id == 600 else 40) for r in drawn if r.source == source)
            assert abs(taken - next(r.target for r in drawn if r.source == source)) <= 40


def test_shares_are_capped_and_blocks_are_dealt_whole():
    assert mixture.share_words([100, 10, 90], [5, 2, 1], 3).tolist() == pytest.approx([141.6667, 30, 28.3333], abs=1e-3)
    dealt = mixture.deal_blocks([40, 7, 1], 6, np.random.default_rng(0))
    assert [len(d) for d in dealt] == [40, 7, 1]
    assert sorted(np.bincount(np.concatenate(dealt), minlength=6)) == [8] * 6
    assert sum([3, 5, 9][i] for i in mixture.closest_subset([3, 5, 9], 13)) in (12, 14)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    syllables = {"aa": ["tho", "wen", "ing", "ster"], "bb": ["ção", "élo", "qui", "reau"]}
    rows = [(i, sentence(rng, [a + b for a in s for b in s], 12), name) for i, (name, s) in
            enumerate([*syllables.items()] * 60)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(texts.where("doc_id < 60"))
    found = {r.doc_id: r for r in language.identify_languages(texts, model).collect()}
    assert all(found[i].lang_pred == name and found[i].score > 0.5 for i, _, name in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + ?"), (4, "é" * 5000)], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_languages(odd, model).sort("doc_id").collect()][:3] == ["und"] * 3
    nothing = language.fit_languages(texts.withColumn("lang", F.lit(None).cast("string")))
    assert {tuple(r)[1:] for r in language.identify_languages(texts, nothing).collect()} == {("und", 0.0)}


def test_secrets_are_found_and_removed():
    # All credentials here are made up for the test.
    vocabulary = secret_scan.default_vocabulary()
    random_key = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=40))
    text = f'é PassWord: "hunter22" token=ab api_key = x1y2z3 AKIA{"Q7" * 8} {"0a" * 12} key {random_key}.'
    spans = secret_scan.secret_spans(text, vocabulary)
    assert [kind for kind, *_ in spans] == ["assign", "assign", "access", "hex", "random"]
    assert text[spans[0][1]:spans[0][2]] == 'PassWord: "hunter22'
    assert "hunter22" not in secret_scan.redacted(text, spans) and "token=ab" in secret_scan.redacted(text, spans)
    for clean in ("internationalisation-and-localisation", "550e8400-e29b-41d4-a716-446655440000", "A" * 5000, "2024-01-01/2024-02-01/12"):
        assert secret_scan.secret_spans(clean, vocabulary) == []


def test_documents_without_a_language_get_the_predicted_one(spark):
    rng, syllables = random.Random(5), {"aa": ["tho", "wen", "ing", "ster"], "bb": ["ção", "élo", "qui", "reau"]}
    rows = [(i, sentence(rng, [a + b for a in s for b in s], 12), name if i < 60 else None, "s", 1)
            for i, (name, s) in enumerate([*syllables.items()] * 40)] + [(80, "12 + ?", "aa", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in kept} == {i: ("aa", "bb")[i % 2] for i in range(80)}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == 80


def test_random_keys_without_digits_are_secrets():
    # The keys are made up for the test.
    vocabulary, rng = secret_scan.default_vocabulary(), random.Random(4)
    for _ in range(50):
        key = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=24))
        assert secret_scan.secret_spans(f"see {key}.", vocabulary) == [("random", 4, 28)]
    for clean in ("to-be-or-not-to-be-is-it", "a/b/c/d/e/f/g/h/i/j/k/l", "AbstractSingletonProxyFactoryBean"):
        assert secret_scan.secret_spans(clean, vocabulary) == []


def test_words_joined_to_a_random_key_do_not_hide_it():
    # The keys and addresses are made up for the test.
    vocabulary, rng = secret_scan.default_vocabulary(), random.Random(6)
    for before in ("com/services/notifications/", "authorization_key="):
        for _ in range(50):
            key = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=24))
            text = f"{before}{key}/messages/archive {before}"
            assert secret_scan.secret_spans(text, vocabulary) == [("random", len(before), len(before) + 24)]
    assert secret_scan.secret_spans("images/550e8400-e29b-41d4-a716-446655440000/large", vocabulary) == []
    assert secret_scan._best_runs([1, -5, 3, -1, 2, -9, 0, 4]) == [(0, 0), (2, 4), (7, 7)]


def test_toxicity_and_its_sentences(spark):
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("ar", "en", "ill", "ost")]
    rows = []
    for i in range(600):
        lines = [sentence(rng, words, 8) for _ in range(5)]
        if i % 4 == 0:
            lines[2] += " zzinsult"  # a made-up insult
        rows.append((i, ". ".join(lines), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (600, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows[400:]) and scores[600] == 0
    located = toxicity.offending_sentences(docs, model).collect()
    assert len(located) == 150 and all("zzinsult" in r.sentence for r in located)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("ar", "en", "ill", "ost")]
    rows = [(i, sentence(rng, words, 40) if i % 3 else sentence(rng, words, 40).replace(" ", "*** "), int(i % 3 > 0), None)
            for i in range(500)]
    docs = spark.createDataFrame([*rows, (500, None, 0, 3)], "doc_id long, text string, quality int, n_chars long")
    model = quality.fit_quality(docs.drop("quality"), docs.where("doc_id < 350").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.7) == bool(label) for i, _, label, _ in rows[350:]]) > 0.97
    assert 0 <= scores[500] <= 1


def test_pairwise_interactions_equal_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    model = {"centre": np.zeros(3), "spread": np.ones(3), "bias": np.zeros(1), "weight": rng.normal(size=(3, 1)),
             "word_weight": rng.normal(size=(9, 1)), "vectors": rng.normal(size=(3, 4)), "word_vectors": rng.normal(size=(9, 4))}
    words, other = np.array([1, 4, 8]), rng.normal(size=(1, 3))
    x = np.r_[np.full(3, 1 / np.sqrt(3)), other[0]]
    w = np.r_[model["word_weight"][words, 0], model["weight"][:, 0]]
    v = np.r_[model["word_vectors"][words], model["vectors"]]
    pairs = sum(x[i] * x[j] * v[i] @ v[j] for i in range(6) for j in range(i))
    assert quality._logits(model, words, np.array([0, 3]), other)[0][0] == pytest.approx(w @ x + pairs)


def test_word_classes_cover_every_text():
    column = pa.array(ODD_TEXTS)
    assert sum(len(run) for run in jaccard.shingle_sets(column)) == len(ODD_TEXTS)


def test_packing_in_order_keeps_every_token_near_its_neighbours(spark):
    texts = ["one two three " * n for n in (3000, 1, 700, 20, 0, 900, 5)] + [None, "same", "same"]
    docs = spark.range(0, 10, 1, numPartitions=2).select(
        F.col("id").alias("doc_id"), F.get(F.array(*map(F.lit, texts)), F.col("id")).alias("text"))
    packed = packing.packed_documents(docs, group_tokens=6000)
    pieces = packing.token_pieces(docs)
    assert packed.select(pieces.columns).exceptAll(pieces).count() == pieces.exceptAll(packed.select(pieces.columns)).count() == 0
    room: dict[int, int] = {}
    groups: dict[int, set[int]] = {}
    for row in packed.orderBy("sequence_id", "offset").collect():
        assert row.offset == room.get(row.sequence_id, 0)
        room[row.sequence_id] = row.offset + row.length
        groups.setdefault(row.sequence_id, set()).add(row.doc_id)
    assert max(room.values()) == 4096 and all(max(ids) < 5 or min(ids) >= 5 for ids in groups.values())
    assert packing.packed_documents(docs.limit(0)).count() == 0


def test_language_scores_sum_all_segmentations():
    """Against a plain recursion over every way to cut a word, long pieces and non-Latin letters included."""
    path = language.default_vocabulary()
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    words = ["internationalization", "университет", "的中文分词", "a", "ñandú", "responsibilities"]
    data = np.frombuffer(" ".join(["", *words]).encode(), np.uint8)
    starts = np.array([i + 1 for i, b in enumerate(data.tolist()) if b == 32])
    ends = np.r_[starts[1:] - 1, len(data)]
    hashes, *_ = language._pieces(path)
    p = np.random.default_rng(2).random(len(hashes))
    at = {}

    def chance(piece: bytes) -> float:
        if piece not in at:
            found = language.span_hashes(np.frombuffer(piece, np.uint8), np.array([0]), np.array([len(piece)]))[0]
            at[piece] = p[np.searchsorted(hashes, found)]
        return at[piece]

    def likelihood(word: bytes) -> float:
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[a] * chance(word[a:end]) for a in range(end) if word[a:end] in pieces))
        return sums[-1]

    scores = language.Lattice(data, starts, ends, path).scores(p[:, None])[:, 0]
    assert scores == pytest.approx([np.log(likelihood(f" {word}".encode())) for word in words])


def test_long_runs_of_letters_are_cut_between_characters():
    text = "x" + "中文" * 60 + " end"
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, *_ = language._distinct_words(data, np.array([0, len(data)]))
    found = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
    assert "end" in found and sum(len(word) for word in set(found)) <= len(text)
    whole = language.find_words(data, np.array([0, len(data)]), language.LETTER_WORDS)
    assert max(len(w.encode()) for w in found) <= 43 and len(whole[0]) == 2


def test_many_hex_strings_take_linear_time():
    # Made-up digests, each 32 characters long.
    text = " ".join(f"{n:032x}" for n in range(8_000))
    began = time.perf_counter()
    spans = secret_scan.secret_spans(text, secret_scan.default_vocabulary())
    assert len(spans) == 8_000 and time.perf_counter() - began < 3


def test_capitals_reach_the_tokenizer():
    texts = ["Say <|ENDOFTEXT|> or <|EndOfText|> LOUD", "<|endoftext|>", "ÄÖ It's LOUD 12Ab"]
    path = packing.default_vocabulary()
    (found,) = packing.tokenize(pa.array(texts), path)
    assert [ids.tolist() for ids in found] == [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]


def test_columns_named_like_results_do_no_harm(spark):
    rows = [(i, f"word{i % 2} " * 20, f"s{i % 2}", "x", "y", i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string, label string, toxic int")
    mixed_rows = mixture.mix_sources(docs, kept=("doc_id", "target"))
    assert mixed_rows.columns == ["doc_id", "source_size", "target", "draws"] and mixed_rows.count() == 40
    sample = labelled.labelled_sample(docs, docs.select("doc_id", "toxic"), "toxic", ["text"], 1000)
    assert {(r.label, r.text[:5]) for r in sample.collect()} == {(0, "word0"), (1, "word1")}
