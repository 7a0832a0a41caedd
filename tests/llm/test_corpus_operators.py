"""Corpus operators against brute-force versions, round trips and held-out accuracy, on small made-up texts.

All texts, credentials and personal data here are invented for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeloom.llm import (jaccard_join, language, line_dedup, mixing, neighbours, packing, personal_data, quality,
                           secrets, substring_dedup)

WORDS = [f"{a}{b}" for a in ("ba", "ko", "ri", "tu", "me") for b in ("la", "sen", "dor", "vi", "nap", "x")]
# The last columns clash with names that operators add.
SCHEMA = "doc_id long, text string, source string, n_words string, kept string, hash string, n_lines int"


def passage(seed: int, length: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=length))


def make(spark, rows):
    return spark.createDataFrame([(i, text, source, "own", "own", "own", 1) for i, text, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    shared = passage(1, 40)
    lines = "\n".join(passage(i, 5) for i in range(10, 16))
    near = passage(2, 120).split()
    texts = [None, "", "  \n\t ", "one", "two words", shared, f"{passage(3, 30)} {shared} {passage(4, 30)}", shared,
             lines, f"{passage(5, 6)}\n{lines}\n{passage(6, 6)}", f"{lines}\n{lines}", "\n\n\n\n", " ".join(near),
             " ".join([*near[:60], "changed", *near[61:]]), " ".join(near[:60]), passage(7, 6000), "naïve élan übrig " * 9]
    found = [(i, text, ("a", "b", None)[i % 3]) for i, text in enumerate(texts)]
    # A repeated row, a null id, and an id that stands for two texts.
    return [*found, found[6], (None, passage(8, 25), "a"), (3, passage(9, 30), "b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return make(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return make(spark, [])


def distinct(rows):
    """Rows with one id and text are one document; only those with an id of their own have a place in the order."""
    ids = Counter(i for i, text in {(i, text) for i, text, _ in rows})
    return {i: text or "" for i, text, _ in rows if i is not None and ids[i] == 1}


def test_repeated_passages_go_but_for_the_first(docs, rows):
    seen, kept = {}, {}
    order = sorted({(i is not None, i or 0, text or "") for i, text, _ in rows})
    for _, i, text in order:
        words = text.encode().split()
        for start in range(len(words) - 19):
            seen.setdefault(tuple(words[start:start + 20]), (i, text, start))
    for i, text in distinct(rows).items():
        words = text.encode().split()
        gone = {start + k for start in range(len(words) - 19) for k in range(20)
                if seen[tuple(words[start:start + 20])] != (i, text, start)}
        kept[i] = b" ".join(word for place, word in enumerate(words) if place not in gone).decode()
    found = {row.doc_id: row.kept for row in substring_dedup.remove_repeats(docs).collect()}
    assert {i: found[i] for i in kept} == kept
    assert found[7] == ""


def test_repeated_three_line_windows_go(docs, rows):
    found = {row.doc_id: row for row in line_dedup.remove_repeated_lines(docs).collect()}
    assert found[9].text.split("\n") == [passage(5, 6), passage(6, 6)] and found[9].n_removed_lines == 6
    assert found[10].text == "" and found[8].text == rows[8][1]
    assert found[11].text == "\n\n\n\n" and found[0].text is None and found[8].n_words == "own"


def test_copies_of_short_texts_go(spark):
    texts = ["one long line", "first\nsecond", "one long line ", "first\nsecond", "first", "one long line\n\n", "", "", "first\n"]
    found = line_dedup.remove_repeated_lines(make(spark, [(i, text, "s") for i, text in enumerate(texts)])).collect()
    found = {row.doc_id: (row.text, row.n_removed_lines) for row in found}
    assert found == {i: (text, 0) for i, text in enumerate(texts)} | {2: ("", 1), 3: ("", 2)}


def test_similar_documents_share_a_component(docs, rows):
    sets = {i: set(jaccard_join.shingles(text.encode()).tolist()) for i, text in distinct(rows).items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a, own in sets.items():
            for b, other in sets.items():
                if own and other and 100 * len(own & other) >= 85 * len(own | other):
                    component[a] = component[b] = min(component[a], component[b])
    found = {row.doc_id: row for row in jaccard_join.join_similar(docs).collect()}
    assert {i: found[i].component_id for i in sets} == component and component[13] == 12
    assert {i: found[i].n_shingles for i in sets} == {i: len(own) for i, own in sets.items()}
    kept = jaccard_join.keep_first(docs)
    assert kept.columns == docs.columns
    ids = [row.doc_id for row in kept.collect()]
    assert 13 not in ids and 12 in ids and None in ids and ids.count(3) == 2 and ids.count(6) == 1


def test_packing_keeps_every_token_once(docs, rows):
    pieces = packing.pack(docs, capacity=64).collect()
    by_sequence, lengths = {}, Counter()
    for piece in pieces:
        by_sequence.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
        lengths[piece.doc_id] += piece.length
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) == -(-sum(lengths.values()) // 64)
    assert lengths[0] == lengths[1] == 1
    single = next(piece for piece in pieces if piece.doc_id == 0)
    assert zlib.crc32(single.ids) == zlib.crc32(np.zeros(1, "<u4").tobytes())
    assert packing.cut(150, 64) == [(0, 22), (22, 64), (86, 64)]


def test_packed_ids_spell_the_texts(docs, rows, monkeypatch):
    vocabulary = packing.Vocabulary.read(os.environ["TOKENIZER_DIR"])
    expected = {i: packing.encode(vocabulary, text.encode()).tobytes() for i, text in distinct(rows).items() if i != 6}

    def found():
        ids = {}
        for piece in sorted(packing.pack(docs, capacity=64).collect(), key=lambda piece: piece.start):
            assert len(piece.ids) == 4 * piece.length
            ids[piece.doc_id] = ids.get(piece.doc_id, b"") + piece.ids
        return {i: ids[i] for i in expected}

    assert found() == expected
    monkeypatch.setattr(packing, "MOST_SENT_RANKS", 0)
    assert found() == expected


def test_fillings_waste_least():
    counts = dict.fromkeys([*range(1, 12), 400, 600, 700], 1)
    assert packing.best_filling(1000, counts, sorted(counts)) == {600: 1, 400: 1}
    for seed in range(200):
        pick = random.Random(seed)
        counts = {length: pick.randint(1, 2) for length in sorted(pick.sample(range(3, 40), 6))}
        totals = {0}
        for length, number in counts.items():
            totals = {total + length * k for total in totals for k in range(number + 1)}
        filling, room = packing.best_filling(60, counts, list(counts)), 60
        assert all(0 < number <= counts[length] for length, number in filling.items())
        assert sum(length * number for length, number in filling.items()) == max(t for t in totals if t <= room)


def test_mix_comes_near_its_targets(spark):
    texts = [(i, passage(i, 5 + i % 40), "abc"[min(2, i % 7)]) for i in range(600)]
    plan = mixing.plan_mix(make(spark, [*texts, (600, None, None)])).collect()
    taken, target = Counter(), {}
    for row in plan:
        assert 0 <= row.copies <= 3
        taken[row.source] += row.copies * row["size"]
        target[row.source] = row.target
    assert sum(target.values()) == pytest.approx(sum(row["size"] for row in plan))
    assert all(abs(taken[name] - target[name]) <= 45 for name in target)
    again = mixing.plan_mix(make(spark, [*texts, (600, None, None)])).collect()
    assert sorted(plan, key=str) == sorted(again, key=str)
    assert mixing.mix(make(spark, texts)).count() == sum(row.copies for row in plan)


def test_neighbours_are_the_nearest(spark):
    points = np.random.default_rng(0).normal(size=(600, 8)).astype(np.float32)
    points[100:160] = points[0]
    rows = [(i, point.tolist()) for i, point in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0, 2.0]), rows[5]]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = neighbours.search(vectors, vectors.where("vec_id % 50 = 0"), shard_vectors=200).collect()
    hits = 0
    for query in range(0, 600, 50):
        distance = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        distance[query] = np.inf
        expected = np.lexsort((np.arange(600), distance))[:10].tolist()
        own = [row.vec_id for row in sorted(found, key=lambda row: row.rank) if row.query_id == query]
        assert len(own) == 10
        hits += len(set(own) & set(expected))
        if query == 0:
            assert own == expected
    assert hits >= 0.9 * 120


def test_language_is_found_in_held_out_texts(spark):
    syllables = {"x": ["ba", "lo", "mi"], "y": ["sch", "ung", "er"], "z": ["ñe", "quo", "ía"]}
    texts = []
    for i in range(300):
        own, pick = "xyz"[i % 3], random.Random(i)
        texts.append((i, " ".join("".join(pick.choices(syllables[own], k=3)) for _ in range(12)), own))
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 200"))
    found = language.identify(table.where("doc_id >= 200"), ["doc_id", "lang"], model).collect()
    assert sum(row.lang == row.lang_pred for row in found) >= 98 and all(0 <= row.score <= 1 for row in found)
    assert model.predict(b"123 !?") == ("und", 0.0, False)
    assert language.train(table.limit(0)).predict(b"text")[0] == "und"


def test_rare_languages_are_learnt(spark):
    texts = [(i, f"{chr(0x4e00 + i) * 9} {chr(0x4e00 + i) * 7}", f"l{i}") for i in range(40)]
    model = language.train(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    assert [model.predict(text.encode())[0] for _, text, _ in texts] == [own for _, _, own in texts]


def test_private_keys_are_covered_whole(spark):
    # Made-up keys, for the test only.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join(["MIIEfake" * 8] * 3 + ["fake+/=="])
    keys = [f"{begin}\n{body}\n{end}", f"{begin}\nProc-Type: 4,ENCRYPTED\n\n{body}\n{end}", f"{begin}\n{body}",
            f"{begin}\n{body}\n{end}".replace("\n", "\\n")]
    texts = [f"é {key}{after}" for key, after in zip(keys, (" then text", " then text", ". Then text", "' then"))]
    found = secrets.find_secrets(make(spark, [(i, text, "s") for i, text in enumerate([*texts, " ".join(texts)])])).collect()
    found = {row.doc_id: [span.text for span in row.private_key] for row in found}
    assert found == {**{i: [key] for i, key in enumerate(keys)}, 4: keys}


def test_secrets_are_found_where_they_stand(spark):
    texts = ["é password = 'hunter2secret' x", "token:abc", "AKIA" + "A1" * 9, "id " + "0f" * 14, None, "plain",
             "ghp_" + "a1B2" * 10, "API_KEY: token=token:abcdefgh"]
    found = secrets.find_secrets(make(spark, [(i, text, "s") for i, text in enumerate(texts)])).collect()
    for row, text in zip(sorted(found, key=lambda row: row.doc_id), texts):
        expected = [(m.start(), m.end()) for m in re.finditer(secrets.ASSIGNED, text or "") if len(m[2]) >= 6]
        assert [(span.start, span.end) for span in row.assign] == expected
        assert all((text or "")[span.start:span.end] == span.text for rule in secrets.RULES for span in row[rule.kind])
        assert len(row.github) == (row.doc_id == 6) and len(row.access) == (row.doc_id == 2)
    assert secrets.trigram_query("AKIA[A-Z]+") == [{"aki", "kia"}] and secrets.trigram_query("[0-9a-f]{24,}") == []


def test_personal_data_teaches_its_contexts(spark):
    texts = [f"word reach me on person{i}@mail.example now" for i in range(12)]
    texts += ["please reach me on QX-448812 today", "4111 1111 1111 1111 and 4111 1111 1111 1112", "at 10.0.0.300 or 10.0.0.30",
              "é +1 (555) 010-7788", None]
    found = {row.doc_id: row for row in personal_data.find_personal_data(
        make(spark, [(i, text, "s") for i, text in enumerate(texts)])).collect()}
    assert [span.text for span in found[12].other] == ["QX-448812"]
    assert [(span.start, span.end) for span in found[13].card] == [(0, 19)]
    assert [span.text for span in found[14].ip] == ["10.0.0.30"] and [span.start for span in found[15].phone] == [2]
    assert all(len(found[i].email) == 1 for i in range(12)) and found[16].email == []


def test_contexts_are_whole_words_of_any_length(spark):
    """Made-up identifiers behind two contexts that differ only far ahead of them."""
    known, other = (f"{letter * 60}code is-{'x' * 50}" for letter in "ab")
    texts = [f"the {known} {i}person@mail.example" for i in range(12)]
    texts += [f"the {known} QX-448812", f"the {other} QX-993377", f"alone QX-115599 {' ' * 100_000}{known} \t ZZ-448813"]
    found = {row.doc_id: [span.text for span in row.other] for row in personal_data.find_personal_data(
        make(spark, [(i, text, "s") for i, text in enumerate(texts)])).collect()}
    assert [found[i] for i in (12, 13, 14)] == [["QX-448812"], [], []]


def test_identifier_scores_settle(spark):
    # Made-up identifiers: half of context a is known; b and c are reached over it; few of d are known.
    edges = [("a", f"seed{i}", 1) for i in range(100)] + [("a", f"new{i}", 0) for i in range(100)]
    edges += [("b", f"new{i}", 0) for i in range(50)] + [("b", f"far{i}", 0) for i in range(5)]
    edges += [("c", f"far{i}", 0) for i in range(5)] + [("c", "farthest", 0)]
    edges += [("d", f"seed{i}", 1) for i in range(10)] + [("d", f"other{i}", 0) for i in range(40)]
    scores = personal_data.score_identifiers(spark.createDataFrame(edges, "pattern string, identifier string, seed int"))
    found = {row.identifier for row in scores.where("score >= 0.8").collect()}
    assert found == {f"new{i}" for i in range(100)} | {f"far{i}" for i in range(5)} | {"farthest"}


def test_quality_rules(spark):
    good = passage(1, 60)
    texts = [good, good.upper(), " ".join(word + "$$$" for word in good.split()), passage(2, 8) + (" again and" * 30), None,
             passage(3, 19)]
    judged = quality.judge(make(spark, [(i, text, "s") for i, text in enumerate(texts)]), ["doc_id", "kept"]).collect()
    assert [row.kept for row in sorted(judged, key=lambda row: row.doc_id)] == [True] + [False] * 5
    assert judged[0].word_chars == len(good.replace(" ", ""))
    assert quality.keep_good(make(spark, [(1, good, "s")])).first().kept == "own"


def test_empty_tables_and_odd_rows(docs, empty, spark):
    for apply in (lambda d: quality.judge(d, ["doc_id"]), line_dedup.remove_repeated_lines, jaccard_join.join_similar,
                  mixing.plan_mix, substring_dedup.remove_repeats, secrets.find_secrets,
                  personal_data.find_personal_data):
        assert apply(empty).count() == 0
        assert apply(docs).count() == docs.count()
    assert packing.pack(empty).count() == 0 and mixing.mix(empty).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.search(none, none).count() == 0
    assert docs.where(F.col("text").isNull()).count() == 1
