"""Corpus jobs against plain versions of what they return, over small tables made up here.

The plain versions share no code with the operators. All texts, credentials and
personal data are invented for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from storeloom.llm import decontamination, jobs, lexical_search, periodic_runs

WORDS = [f"{a}{b}" for a in ("ba", "ko", "ri", "tu", "mé") for b in ("la", "sen", "dor", "vi", "Nap", "x9")]
SPACES = "[^\x20\x09-\x0D]+"
# The last columns clash with names that operators add.
DOCUMENTS = "doc_id long, text string, source string, lang string, n_words string, hits string, key int"


def passage(seed: int, length: int, words=tuple(WORDS)) -> str:
    return " ".join(random.Random(seed).choices(words, k=length))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


ITEMS = [(1, passage(1, 30)), (2, passage(2, 10)), (3, passage(3, 12) + ". And, more!"), (10, "Two words"), (11, "unseen"),
         (12, None), (13, " .,! "), (14, passage(1, 30)), (14, passage(1, 30)), (15, "again " * 12)]


@pytest.fixture(scope="module")
def texts():
    item = passage(1, 30).split()
    long = passage(20, 30_000)
    found = [None, "", " \n\t ", "one", passage(1, 30), f"{passage(4, 50)} {' '.join(item[5:15])} {passage(5, 9)}",
             f"{passage(6, 20)} {' '.join(item[5:14])} {passage(7, 20)}", f"{passage(2, 10)}-{passage(3, 12)}".upper(),
             "say: two  WORDS, two words", "again " * 40, f"{long} {passage(2, 10)} {long}", passage(1, 30), passage(8, 9),
             "a b c " * 5 + "a b", "x " * 6 + "y " * 5, "    \u0085", " " * 100_000 + "end", "\n" * 50_000]
    near = passage(30, 150).split()
    found += [" ".join(near), " ".join([*near[:70], "changed", *near[71:]]), " ".join([*near[:69], "more", "changed", *near[71:]]),
              "good\nline\ngood\n \n \nline", "#$% <tag> " * 9 + passage(31, 40)]
    # Made-up credentials and personal data.
    found += ["é password = 'hunter2secret' and TOKEN:abc", "Api_Key=AKIA" + "Z9" * 12 + " id 0123456789abcdef01234567 ", "AKIA" + "B" * 15,
              "secret: token=abcdefgh passwd=short", "deadbeef" * 4 + "g" + "cafe" * 5, "mail é a.b+c@ex-ample.co.uk, x@y or @z.de",
              "10.0.0.1 and 256.1.1.1, 1.2.3.4.5", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "call +1 (555) 010-7788 or +12 34",
              "5500-0000-0000-0004 5500-0000-0000-0004", "https://u:p@host.example/x?a=b@c.d"]
    return found + [passage(100 + i, 5 + i) for i in range(60)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(3 * i, text, "abc"[i % 3], "xy"[i % 2], "own", "own", 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def ranked(texts, items):
    """The ten best documents of each item, scored one pair at a time."""
    def terms(text):
        return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    found = {3 * i: Counter(terms(text)) for i, text in enumerate(texts) if terms(text)}
    number, total = len(found), sum(own.total() for own in found.values())
    holding = Counter(term for own in found.values() for term in own)
    rows = set()
    for item_id, text in items:
        scores = []
        for doc_id, own in found.items():
            m = 100 - 75 + 75 * own.total() * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[term] + 1)))
                        * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * m)) for term in terms(text) if term in own)
            if score > 0:
                scores.append((-score, doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)}
    return rows


def test_best_documents_of_each_query(spark, folder, texts, monkeypatch):
    expected = ranked(texts, ITEMS)
    found = jobs.search_benchmark_items(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    in_blocks = lexical_search.search(docs, items, block_characters=300)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 1)
    assert {tuple(row) for row in in_blocks.collect()} == expected
    assert {tuple(row) for row in lexical_search.search(docs.coalesce(1), items).collect()} == expected


def test_searches_without_documents_or_queries(spark, folder, empty):
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    assert lexical_search.search(empty, items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
    twice = spark.createDataFrame([(None, "some text"), (4, "some text"), (4, "some text"), (5, "other")], "doc_id long, text string")
    found = lexical_search.search(twice, spark.createDataFrame([(None, "text")], "item_id long, text string")).collect()
    assert [row.doc_id for row in sorted(found, key=lambda row: row.rank)] == [None, 4, 4] and found[0].item_id is None


def leaked(texts, items):
    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item_id, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item_id)
    rows = {}
    for number, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for width in {len(window) for window in windows}:
            for i in range(len(own) - width + 1):
                if ids := windows.get(tuple(own[i:i + width])):
                    found |= ids
                    hit.update(range(i, i + width))
        rows[3 * number] = (len(own), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit))
    return rows


def test_passages_of_benchmark_items_are_hit(spark, folder, texts):
    found = jobs.find_benchmark_leaks(spark, folder)
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    found, expected = {row.doc_id: tuple(row)[1:] for row in found.collect()}, leaked(texts, ITEMS)
    assert found == expected
    # Ten words in a row are found, nine are not.
    assert found[15][1] == 10 and found[18][1] == 0 and found[12][2] == 2


def test_leaks_of_odd_tables(spark, folder, empty):
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    assert decontamination.find_leaks(empty, items).count() == 0
    clean = decontamination.find_leaks(docs.unionAll(docs), items.limit(0)).collect()
    assert len(clean) == 2 * docs.count() and not any(row.hits or row.item_ids for row in clean)
    rows = spark.createDataFrame([(None, passage(2, 10)), (None, passage(2, 10)), (None, "x")], "doc_id long, text string")
    found = decontamination.find_leaks(rows, spark.createDataFrame([(None, passage(2, 10))], "item_id long, text string"))
    assert sorted([[tuple(hit) for hit in row.hits] for row in found.collect()]) == [[], [(0, 10)], [(0, 10)]]


def runs_of(words):
    """Every run as start, length and period, found by trying all periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            own = words[start:start + length]
            if length >= max(6, 4 * period) and not any(own[p:] == own[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_repeated_words(spark):
    texts = [None, "", "one", "a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a", ("a a a a a a b " * 5) + "a a a", "é  é  " * 3]
    for seed in range(150):
        pick, words = random.Random(seed), []
        while len(words) < 80:
            words += pick.choices("abc", k=pick.randint(1, 15)) * pick.choice((1, 1, 4, 5, 7))
        texts.append("  ".join(words))
    rows = [(i, text, "s", "l", "own", "own", 1) for i, text in enumerate(texts)]
    found = jobs.describe_periodic_runs(spark.createDataFrame(rows, DOCUMENTS))
    assert found.columns == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    found = {row.doc_id: tuple(row)[1:] for row in found.collect()}
    for i, text in enumerate(texts):
        words = re.findall(SPACES, text or "")
        runs = runs_of(words)
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[i] == (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                            sha("".join(f"{start},{length},{period}\n" for start, length, period in runs)),
                            sha(" ".join(word for place, word in enumerate(words) if place not in gone)))


def test_runs_in_very_long_and_missing_texts(spark, empty):
    assert periodic_runs.collapse_runs(empty).count() == 0
    texts = ["word " * 300_000, passage(1, 100_000) + " " + (passage(2, 50_000) + " ") * 4, " " * 1_000_000]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate([*texts, *texts[:1]])], "doc_id long, text string")
    found = {row.doc_id: row for row in periodic_runs.collapse_runs(rows).collect()}
    assert [tuple(run) for run in found[0].runs] == [(0, 300_000, 1)] and found[0].collapsed == "word" and found[3][2:] == found[0][2:]
    assert [(run.length, run.period) for run in found[1].runs if run.period > 100] == [(200_000, 50_000)] and found[2].n_words == 0


def digest(spans: list[tuple[str, int, int]]) -> str:
    return sha(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans))


def test_secrets_of_every_document(spark, folder, texts):
    names = "|".join("".join(f"[{letter.upper()}{letter}]" if letter.isalpha() else letter for letter in name)
                     for name in ("password", "passwd", "secret", "token", "api_?key"))
    rules = {"assign": f"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    valid = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    found = {row.doc_id: row for row in jobs.find_secrets(spark, folder).collect()}
    assert len(found) == len(texts) and sum(row.n_access for row in found.values()) == 1
    for i, text in enumerate(texts):
        own = {kind: [m.span() for m in re.finditer(rule, text or "") if valid[kind](m)] for kind, rule in rules.items()}
        in_order = sorted((start, rank, kind, end) for rank, kind in enumerate(own) for start, end in own[kind])
        row = found[3 * i]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(len, own.values())), text
        assert row.base_sha256 == digest([(kind, start, end) for start, _, kind, end in in_order])
        assert all(f"{kind}:{start}:{end}" in row.spans.split(",") for start, _, kind, end in in_order)


def test_personal_data_of_every_document(spark, folder, texts):
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": "[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def is_card(text):
        digits = [int(sign) for sign in re.sub("[^0-9]", "", text)][::-1]
        total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        return 13 <= len(digits) <= 19 and total % 10 == 0

    valid = {"email": bool, "ip": lambda text: all(int(part) <= 255 for part in text.split(".")), "card": is_card,
             "phone": lambda text: 9 <= len(re.sub("[^0-9]", "", text)) <= 15}
    found = {row.doc_id: row for row in jobs.find_personal_data(spark, folder).collect()}
    assert sum(row.n_card for row in found.values()) == 1 and sum(row.n_email for row in found.values()) == 3
    for i, text in enumerate(texts):
        own = {kind: [m.span() for m in re.finditer(rule, text or "") if valid[kind](m[0])] for kind, rule in rules.items()}
        row = found[3 * i]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(len, own.values())), text
        assert row.base_sha256 == digest([(kind, start, end) for kind in own for start, end in own[kind]])


def test_packed_tokens_are_those_of_the_tokenizer(spark, tmp_path, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*texts, " " * 1_000_000, "\n" * 1_000_000 + "end", "a<|endoftext|>b"]
    rows = [(i, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    pieces, filled = {}, {}
    for row in jobs.pack_sequences(spark, str(tmp_path)).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in rows:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for number, row in enumerate(sorted(pieces[i], key=lambda row: row.piece)):
            own = ids[at:at + row.length]
            assert (row.piece, row.start, row.length) == (number, at, len(own)) and (row.length == 2048 or not number)
            assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(own)}I", *own))
            at += row.length
        assert at == len(ids)
    for places in filled.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    total = sum(length for places in filled.values() for _, length in places)
    assert len(filled) == -(-total // 2048)


def test_similar_documents_of_the_corpus(spark, folder, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(SPACES, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[3 * i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for _ in range(4):
        for a, own in sets.items():
            for b, other in sets.items():
                if a < b and own and other and 100 * len(own & other) >= 85 * len(own | other):
                    component[a] = component[b] = min(component[a], component[b])
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in jobs.join_similar_documents(spark, folder).collect()}
    assert found == {i: (len(own), component[i]) for i, own in sets.items()}
    assert len(set(component.values())) == len(texts) - 3


def test_measures_of_every_document(spark, folder, texts):
    found = {row.doc_id: row for row in jobs.judge_quality(spark, folder).collect()}
    for i, text in enumerate(texts):
        words, lines = re.findall(SPACES, text or ""), (text or "").split("\n")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        copies = sum(n - 1 for line, n in Counter(lines).items() if re.search(SPACES, line))
        row, failed = found[3 * i], len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), copies, len(repeated), failed), text
        assert not (failed and row.kept)


def test_words_taken_of_every_source(spark, folder, texts):
    sizes = {3 * i: len(re.findall(SPACES, text or "")) for i, text in enumerate(texts)}
    own = {name: sum(size for i, size in sizes.items() if "abc"[i // 3 % 3] == name) for name in "abc"}
    weights, target = dict(zip("abc", (1, 2, 3))), {}
    while len(target) < 3:
        left, open_names = sum(own.values()) - sum(target.values()), [name for name in own if name not in target]
        share = {name: left * weights[name] / sum(weights[name] for name in open_names) for name in open_names}
        over = {name: 3.0 * own[name] for name in open_names if share[name] > 3 * own[name]}
        target |= over or share
    taken = Counter()
    for row in jobs.mix_sources(spark, folder).collect():
        name = "abc"[row.doc_id // 3 % 3]
        assert row["size"] == sizes[row.doc_id] and row.source_size == own[name] and row.target == pytest.approx(target[name])
        assert row.taken in [copies * row["size"] for copies in range(4)]
        taken[name] += row.taken
    # The longest text has 60,010 words, the next one 9,000 at most.
    assert all(abs(taken[name] - target[name]) <= 60_010 / 2 + 9000 for name in own)


def test_repeated_passages_of_the_corpus(spark, folder, texts):
    seen, words_of = {}, [re.findall(SPACES, text or "") for text in texts]
    found = {row.doc_id: tuple(row)[1:] for row in jobs.remove_repeated_passages(spark, folder).collect()}
    for i, words in enumerate(words_of):
        gone = set()
        for k in range(len(words) - 19):
            if seen.setdefault(tuple(words[k:k + 20]), (i, k)) != (i, k):
                gone.update(range(k, k + 20))
        assert found[3 * i] == (len(words), len(gone), sha(" ".join(word for k, word in enumerate(words) if k not in gone)))


def test_languages_of_held_out_documents(spark, tmp_path):
    parts = {"x": ["ba", "lo", "mi"], "y": ["sch", "ung", "er"], None: ["ñe", "quo", "ía"]}
    rows = []
    for i in range(400):
        own = ("x", "y", "x", "y", None)[i % 5]
        rows.append((i, " ".join("".join(random.Random(9 * i + k).choices(parts[own], k=3)) for k in range(12)), own))
    rows += [(900, None, "x"), (901, "123 ...", "y"), (902, "balomi " * 60_000, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in jobs.identify_languages(spark, str(tmp_path)).collect()}
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= found[i].score <= 1 for i, _, _ in rows)
    held_out = [i for i, _, own in rows[:400] if own and found[i].held_out]
    assert sum(found[i].lang_pred == rows[i][2] for i in held_out) >= 0.98 * len(held_out) > 50
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "x"
    assert {row.lang_pred for row in found.values()} == {"x", "y", "und"}


def test_repeated_lines_of_long_texts(spark, tmp_path):
    lines = [f"line {i}" for i in range(20_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["own", *lines[5:10_000], "own too"])), (3, None), (4, "\n" * 100_000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in jobs.remove_repeated_lines(spark, str(tmp_path)).collect()}
    assert found[1].text == rows[0][1] and found[2].text == "own\nown too" and found[2].n_removed_lines == 9995
    assert found[3].text is None and found[4].text == rows[3][1]
