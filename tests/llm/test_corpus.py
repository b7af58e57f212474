"""Corpus operators against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdmflow.llm import (jobs, language, mixing, neighbours, packing, prediction, quality, similar_sets, templates, toxicity,
                         warc)
from cdmflow.llm.words import WHITE_SPACE, shingles, split_words
from cdmflow.session import fresh_path

DOCUMENT = "doc_id long, text string, lang string, source string, component_id string"


def words_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in re.split(r"[\x20\x09-\x0d]+", lower) if w]


def documents(spark, texts, langs=None, sources=None):
    """Rows with ids from 0; one column's name clashes with a result's."""
    rows = [(i, t, (langs or [None] * len(texts))[i], (sources or [None] * len(texts))[i], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD_TEXTS = [None, "", " \n\t", "one", "One  TWO\x0bthree", "é É ß", "a" * 5000, "same same same same same same", "1 2 3", "!!! ???"]


def test_words_and_shingles_match_python():
    words = split_words(ODD_TEXTS, WHITE_SPACE)
    assert np.diff(words.first).tolist() == [len(words_of(t)) for t in ODD_TEXTS]
    names = defaultdict(set)
    for w, h in zip((w for t in ODD_TEXTS for w in words_of(t)), words.hashes.tolist()):
        names[w].add(h)
    assert all(len(v) == 1 for v in names.values()) and len(set.union(*names.values())) == len(names)
    hashes, text = shingles(words, 5)
    assert np.bincount(text, minlength=len(ODD_TEXTS)).tolist() == [
        0 if not words_of(t) else max(1, len(words_of(t)) - 4) for t in ODD_TEXTS]


def brute_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = words_of(text)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, "one", "ONE", None]
    for _ in range(12):
        base = prose(rng, rng.choice([6, 30, 80, 200])).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, max(1, len(base) // 25) + 1)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    passage = prose(rng, 60)
    texts += [f"{prose(rng, rng.randrange(5, 40))} {passage}" for _ in range(15)]
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs).collect()}
    want = brute_groups(dict(enumerate(texts)))
    assert found == want
    kept = similar_sets.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in want.values()})


def test_similar_documents_near_the_threshold(spark):
    rng = random.Random(8)
    base, line = prose(rng, 100).split(), prose(rng, 12).split()
    texts = []
    for _ in range(160):
        begin, length = rng.randrange(80), rng.randrange(4, 20)
        copy = base[:begin] + prose(rng, length).split() + base[begin + length * rng.randrange(2):]
        texts.append(" ".join(copy + line * rng.randrange(2)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(documents(spark, texts)).collect()}
    want = brute_groups(dict(enumerate(texts)))
    assert found == want and 1 < len({g for _, g in want.values()}) < 160


def test_similar_documents_with_repeated_and_missing_ids(spark):
    rows = [(7, "a b c d e f", None, None, None), (7, "a b c d e f", None, None, None), (None, "q r s t u v", None, None, None)]
    found = similar_sets.similar_documents(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (7, 7), (7, 7)]


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(0, 60)) for _ in range(400)] + [None, ""]
    sources = [rng.choice(["a", "a", "a", "a", "B", "é", None]) for _ in texts]
    docs = documents(spark, texts, sources=sources)
    plan = mixing.mix_plan(docs).collect()
    assert sorted((r.id, r.size) for r in plan) == [(i, len(words_of(t))) for i, t in enumerate(texts)]
    sizes = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(words_of(text))
    weight = dict(zip(sorted(s for s in sizes if s is not None), (1, 2, 3))) | {None: 1}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in sizes if x not in full) for s in sizes}
        above = {s for s in sizes if target[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    taken = Counter()
    for r in plan:
        assert 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(target[sources[r.id]]) and r.source_size == sizes[sources[r.id]]
        taken[sources[r.id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in sizes)
    assert sorted(plan) == sorted(mixing.mix_plan(docs.repartition(7)).collect())
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_apportionment_matches_one_seat_at_a_time(spark):
    votes = [1000.0, 333.0, 90.0, 7.0, 7.0, 0.5]
    shards = spark.createDataFrame([("s", i, 10_000, v) for i, v in enumerate(votes)], "source string, shard int, size long, votes double")
    seats = [0] * len(votes)
    for _ in range(round(sum(votes) / 10)):
        seats[max(range(len(votes)), key=lambda i: (votes[i] / (2 * seats[i] + 1), -i))] += 1
    assert {r.shard: r.blocks for r in mixing.apportion(shards, 10, 3).collect()} == dict(enumerate(seats))


def test_archives_return_what_was_written(spark):
    big = "<p>é" + "x" * 200
    rows = [(1, "http://a/\n", big), (5, None, big), (3, "http://b", big), (1, "http://a/\n", big), (4, "u", None), (6, "u", ""),
            (8, "u", "short"), (9, "u", "short")] + [(100 + i, f"http://c/{i}", f"<html>page {i} " * 40) for i in range(200)]
    path = fresh_path(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = warc.read_archives(spark, path).collect()
    assert sorted((r.page_id, r.payload_bytes) for r in found) == sorted((p, len((h or "").encode())) for p, _, h in rows)
    revisits = {(r.page_id, r.refers_to) for r in found if r.record_type == "revisit"}
    assert revisits == {(3, 1), (5, 1)}
    payloads = {p: h or "" for p, _, h in rows}
    assert all(bytes(r.payload).decode() == payloads[r.page_id] for r in found if r.record_type == "response")


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 12)).round(2)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12), (1080, []), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), block_rows=150).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 600, 20))
    for query, got in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(600), -scores)).tolist() if i != query][:20]
        assert [i for i, _ in got] == order
        assert [s for _, s in got] == pytest.approx(scores[order].tolist())


def test_packing_loses_nothing(spark):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, *[prose(rng, rng.randrange(1, 300)) for _ in range(60)]]
    rows = packing.pack_documents(documents(spark, texts), length=128).collect()
    encoding = packing.tokenizer(packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS)))
    pieces = defaultdict(dict)
    for r in rows:
        assert len(r.input_ids) == len(r.position_ids) == 128 and r.cu_seqlens[0] == 0
        for doc, at, begin, end in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            assert r.position_ids[begin:end] == list(range(end - begin))
            pieces[doc][at] = r.input_ids[begin:end]
    for i, text in enumerate(texts):
        tokens = [t for at in sorted(pieces[i]) for t in pieces[i][at]]
        assert tokens[-1] == encoding.n_vocab and encoding.decode(tokens[:-1]) == (text or "")


def test_repeated_words_are_encoded_once():
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS))
    encode, asked = packing.tokenizer(ranks).encode_to_numpy, []

    def counted(text, **options):
        asked.append(len(text))
        return encode(text, **options)

    rng = random.Random(5)
    texts = [*ODD_TEXTS, "it's 'tis we'll\nGo.\n\n\tOn", " before", "after ", "two  spaces", "a \n b", "no\u00a0break \u2003wide", "\n", "x\ny z",
             "\u65e5\u672c \u8a9e\u3002 \u00bd \u0301e", "'s 's"]
    prosaic = [prose(rng, 500, 100) for _ in range(40)]
    for some in (texts, prosaic, [None], ["", "b"], ["same", "same same"]):
        asked.clear()
        found = packing.encode_texts(counted, packing.token_sizes(ranks), some)
        assert [f.tolist() for f in found] == [encode(t or "", disallowed_special=()).tolist() for t in some]
        assert some is not prosaic or sum(asked) < 1000


def test_best_fit_takes_the_fullest_row():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 51) for _ in range(300)]
    free: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [room for room in free if room >= size]
        room = min(fits) if fits else 50
        if fits:
            free.remove(room)
        free.append(room - size)
    rows = packing.best_fit(sizes, 50)
    assert sorted(50 - sum(sizes[i] for i in row) for row in rows) == sorted(free)
    assert sorted(i for row in rows for i in row) == list(range(300))


QUESTION = ("A baker in the old town sells 12 loaves to Anna and then gives Anna another 5 loaves before the shop "
            "closes after a walk of 3 km and how many loaves does the baker have left")


def test_benchmark_leaks_find_reworded_questions(spark):
    other = QUESTION.replace("12", "70").replace("5 ", "9 ").replace("Anna", "Marek").replace("km", "miles")
    mixed = other.replace("to Marek", "to Pavel")
    texts = [*ODD_TEXTS, f"Some text before. {QUESTION}. And after.", f"Before this {other} comes more", f"Well {mixed}",
             "A baker in the old town sells bread", QUESTION.upper()]
    n = len(ODD_TEXTS)
    benchmark = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, None), (3, "")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r.reworded for r in templates.benchmark_leaks(docs, benchmark).collect()}
    assert found[n, 1] is False and found[n + 1, 1] is True
    assert (n + 2, 1) not in found and (n + 3, 1) not in found
    kept = templates.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and not {n, n + 1} & {r.doc_id for r in kept.collect()}


def test_benchmark_leaks_find_copies_in_other_case_and_with_one_value_changed(spark):
    question = ("Natalia sold clips to 48 of her friends in April, and then she sold half as many clips in May. "
                "How many clips did Natalia sell altogether in April and May?")
    accents = "Más de una vez Óscar vio la niña en Ávila y después la vio otra vez en el año Ñandú"
    texts = [question.lower(), question.upper(), question.lower().replace("48", "52"), QUESTION.replace("to Anna", "to Marek"),
             accents.upper()]
    benchmark = spark.createDataFrame([(1, question), (2, QUESTION), (3, accents)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.share, r.reworded) for r in templates.benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert found.pop((3, 2))[1] is True
    assert found == {(0, 1): (1, False), (1, 1): (1, False), (2, 1): (1, True), (4, 3): (1, False)}


def test_benchmark_leaks_find_long_passages_and_short_questions(spark):
    rng = random.Random(5)
    # Words without digits, as numbers match each other.
    letters = str.maketrans("0123456789", "abcdefghij")
    passage, short = prose(rng, 300).translate(letters).split(), "Which river crosses Vienna?"
    filler = prose(rng, 40, 90).translate(letters).replace("w", "v")
    texts = [f"{filler} {' '.join(passage[100:113])} {filler}", f"{filler} {' '.join(passage[100:112])} {filler}",
             f"{filler}. {short} {filler} {short}", f"{filler} which river crosses Linz {filler}", "Which river"]
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, short)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in templates.benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 1): pytest.approx(6 / 293), (2, 2): 1}


def slow_log10(training: list[str], text: str, order: int) -> float:
    """Partial matching one byte at a time, straight from its definition."""
    trie = defaultdict(Counter)
    for t in training:
        data = b"\n" * order + " ".join(words_of(t)).encode() + b"\n"
        for i in range(order, len(data)):
            for k in range(order + 1):
                trie[data[i - k:i]][data[i]] += 1
    data, total = b"\n" * order + " ".join(words_of(text)).encode() + b"\n", 0.0
    for i in range(order, len(data)):
        excluded: set[int] = set()
        for k in range(order, -1, -1):
            left = {s: n for s, n in trie.get(data[i - k:i], {}).items() if s not in excluded}
            size = sum(left.values()) + len(left)
            if data[i] in left:
                total += math.log10(left[data[i]] / size)
                break
            total += math.log10(len(left) / size) if left else 0
            excluded |= set(left)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def test_document_probabilities_match_the_definition(spark):
    training = ["the cat sat on the mat", "a cat and a Hat", None, "then they sang"]
    texts = [*ODD_TEXTS, "the cat", "on a mat then xyz"]
    found = prediction.scored_documents(documents(spark, texts), documents(spark, training), order=3, common_words=4).collect()
    counts = Counter(w for t in training for w in [*words_of(t), "\n"])
    total = sum(counts.values())
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        tokens = [*words_of(texts[r.doc_id]), "\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))
        assert r.score == pytest.approx(slow_log10(training, texts[r.doc_id] or "", 3))


def test_document_probabilities_need_no_table_of_all_contexts(spark, monkeypatch):
    gathered, gather = [], prediction._gathered

    def watched(rows):
        gathered.append(gather(rows))
        return gathered[-1]

    monkeypatch.setattr(prediction, "_gathered", watched)
    # Random letters, so that nearly every byte brings a context of its own.
    rng = random.Random(3)
    training = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)) for _ in range(10)]
    texts = [training[0][:300], "".join(rng.choices("abcdefgh", k=300))]
    found = prediction.scored_documents(documents(spark, texts), documents(spark, training)).collect()
    assert sum(len(keys) for keys, _ in gathered) < 1000
    for r in found:
        assert r.score == pytest.approx(slow_log10(training, texts[r.doc_id], 5))


def test_trained_models_on_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    found = jobs.document_languages(spark, small_dir).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    found = jobs.document_toxicity(spark, small_dir).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    found = jobs.document_quality(spark, small_dir).join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("quality_keep").cast("int")).cast("int"))).first()[0] > 0.95


def test_trained_models_on_odd_and_empty_rows(spark):
    # Made-up insults and filler, only to have something to learn from.
    texts = [*ODD_TEXTS, *["you awful blockhead went home " + prose(random.Random(i), 20) for i in range(30)],
             *["the quiet garden " + prose(random.Random(99 + i), 20) for i in range(60)]]
    docs = documents(spark, texts, langs=["xx" if i % 2 else "yy" for i in range(len(texts))])
    labels = spark.createDataFrame([(i, int(len(ODD_TEXTS) <= i < len(ODD_TEXTS) + 30)) for i in range(len(texts))],
                                   "doc_id long, toxic int")
    for some in (docs, docs.limit(0)):
        n = some.count()
        rows = language.with_language(some, language.train(some)).collect()
        assert len(rows) == n and all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in rows)
        rows = toxicity.with_toxicity(some, toxicity.train(some, labels)).collect()
        assert len(rows) == n and all(0 <= r.toxic_score <= 1 for r in rows)
        rows = quality.rated_documents(some).collect()
        assert len(rows) == n and all(0 <= r.quality_score <= 1 for r in rows)
    empty = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert similar_sets.similar_documents(empty).count() == mixing.mix_plan(empty).count() == 0
    assert packing.pack_documents(empty).count() == templates.benchmark_leaks(docs, benchmark).count() == 0
    assert prediction.scored_documents(empty, empty).count() == 0


def test_rows_of_numbers_are_no_reworded_question(spark):
    item = "What comes next: 2 4 8 16 32 64 128 256 512 1024 2048?"
    docs = documents(spark, ["Rainfall in the north 17 23 35 41 52 66 71 88 93 104 115 was measured by hand", item.upper()])
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [r.doc_id for r in templates.benchmark_leaks(docs, items).collect()] == [1]
