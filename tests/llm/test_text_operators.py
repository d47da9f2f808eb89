"""Corpus operators on small made-up tables, against plain-Python versions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import brown, ranking
from blotter.llm.brown import score_texts
from blotter.llm.chat import format_conversations
from blotter.llm.latent import common_subsequence, cut_passages, find_benchmark_passages, short_benchmark_items
from blotter.llm.near_dup import near_duplicates
from blotter.llm.packing import best_fit, pack_documents
from blotter.llm.quality_rules import quality_report
from blotter.llm.ranking import rank_quality
from blotter.llm.secret_scan import PIECE, find_secrets, redacted, scan_secrets
from blotter.llm.token_store import EliasFano, read_tokens, write_tokens
from blotter.llm.tokens import TextEncoder, encoder, read_vocabulary
from blotter.llm.warc_store import archive_round_trip
from blotter.llm.words import text_buffer, word_hashes
from blotter.session import run_folder

SENTENCE = "the quick brown fox and the lazy dog walk to the old mill by the river in the morning while birds sing of rain "
VARIED = " ".join(f"word{i} of the day{i % 7} and" for i in range(60))
# Made-up texts: null, blank, short, repeated, near copies and one very long text.
TEXTS = {
    1: VARIED,
    2: VARIED,
    3: VARIED + " end",
    4: None,
    5: "",
    6: " \n\t ",
    7: "two words",
    8: "Two  WORDS",
    9: SENTENCE * 40,
    10: " ".join(f"other{i * i}" for i in range(20000)),
    11: "ñandú Ünder\x85tok en ſ",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", f"s{i % 2}", "clash") for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, component string").repartition(3)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="aB é\n\t\x0b ", max_size=30), min_size=1, max_size=6))
def test_words_are_those_of_a_plain_split(texts):
    hashes, bounds = word_hashes(*text_buffer(pa.array(texts)))
    plain = [folded(t) for t in texts]
    assert np.diff(bounds).tolist() == [len(p) for p in plain]
    every = [w for p in plain for w in p]
    assert len(set(hashes.tolist())) == len(set(every))
    assert len(set(zip(hashes.tolist(), every))) == len(set(every))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="aB1'sé \n\t\r!— \x85<日", max_size=40), min_size=1, max_size=5))
def test_token_ids_are_those_of_the_tokenizer(texts):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*texts, "a\n\n<|endoftext|> b"]
    ids, bounds = encoder(read_vocabulary()).encode(*text_buffer(pa.array(texts)), 7)
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == own.encode(text, add_special_tokens=False).ids + [7]


def test_new_words_are_tokenized_once_with_nothing_between():
    sent = []

    class Recorder:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            def call(texts, **options):
                sent.append(texts if isinstance(texts, str) else "".join(texts))
                return getattr(self.tokenizer, name)(texts, **options)

            return call

    own = TextEncoder(read_vocabulary())
    plain, own.tokenizer = own.tokenizer, Recorder(own.tokenizer)
    text = "".join(f" word{i}x" for i in range(3000))
    ids, bounds = own.encode(*text_buffer(pa.array([text, text])), 7)
    assert ids.tolist() == 2 * (plain.encode(text, add_special_tokens=False).ids + [7])
    assert len("".join(sent)) == len(text)


def test_bytes_that_are_no_text_are_tokenized_as_replaced():
    # Made-up corrupted text.
    body = b"one \xff two\xc3 three \xe2\x82 four" * 3
    own = TextEncoder(read_vocabulary())
    ids, _ = own.encode(np.frombuffer(body, dtype=np.uint8), np.array([0, len(body)]), 7)
    assert ids.tolist() == own.tokenizer.encode(body.decode("utf-8", "replace"), add_special_tokens=False).ids + [7]


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text in TEXTS.items():
        w = folded(text)
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(len(w) - 2, min(len(w), 1)))}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root = {k: min(root[a], root[b]) if v in (root[a], root[b]) else v for k, v in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 3, 0.85).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_longer_logs_replace_their_beginnings(spark):
    # Made-up chat turns.
    said = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello"], 4: ["hi", "bye"], 5: [None], 6: [""], 7: ["hello", "hi"]}
    rows = [(c, t, "user" if t % 2 == 0 else None, x, "x") for c, turns in said.items() for t, x in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n string")
    found = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in format_conversations(table).collect()}
    assert set(found) == {2, 4, 5, 6, 7}
    assert found[2] == (2, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>unknown\nhello<|im_end|>")
    assert format_conversations(table.limit(0)).count() == 0


def test_log_with_a_repeated_turn_row_replaces_its_beginning(spark):
    # Made-up chat turns; the longer log holds its second turn twice.
    rows = [(1, 0, "user", "hi"), (1, 1, "bot", "hello"), *[(2, t, r, x) for t, r, x in [(0, "user", "hi"), (1, "bot", "hello"), (1, "bot", "hello"), (2, "user", "bye")]]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [(r.conv_id, r.n_turns) for r in format_conversations(table).collect()] == [(2, 4)]


def test_quality_measures_match_a_plain_count(docs):
    for r in quality_report(docs).collect():
        text = TEXTS[r.doc_id] or ""
        w = words(text)
        windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered)), r.doc_id
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (r.base_failed and r.kept)
    assert quality_report(docs.limit(0)).count() == 0


def test_shouted_text_is_far_from_its_language(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    loud = table.where("doc_id < 40").select(F.lit(-1).cast("long").alias("doc_id"), F.upper("text").alias("text"), "lang").limit(1)
    report = quality_report(table.select("doc_id", "text", "lang").union(loud)).where("not base_failed")
    assert report.where("doc_id = -1 and kept").count() == 0
    assert report.where("doc_id >= 0").agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.8


@pytest.mark.parametrize("copies", [1, 2])
def test_no_text_is_judged_by_itself(spark, sf001, copies):
    """Neither under a language of its own nor beside another of its kind."""
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").limit(300)
    long = [r.text.upper() for r in table.where("length(text) > 1000 AND lang = 'en'").limit(3).collect()]
    # Made-up labels: the first texts claim a language that nothing else has.
    rows = [(-1 - n, text, "zz" if n < copies else "en") for n, text in enumerate(long)]
    report = quality_report(table.union(spark.createDataFrame(rows, table.schema))).where("doc_id < 0 AND NOT base_failed").collect()
    assert report and all(not r.kept and r.character_distance > 0.6 for r in report)


def test_distances_match_a_plain_version(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    report = {r.doc_id: r for r in quality_report(table).collect()}
    texts = {r.doc_id: (r.lang, words(r.text)) for r in table.collect()}
    frequent, counts = {}, {}
    for lang in {lang for lang, _ in texts.values()}:
        total = Counter(w for own, ws in texts.values() if own == lang for w in ws)
        frequent[lang] = sorted(total, key=lambda w: (-total[w], w.encode()))[:12]
    for i, (lang, ws) in texts.items():
        own = Counter(ws)
        counts[i] = np.array([*(own[w] for w in frequent[lang]), len(ws) - sum(own[w] for w in frequent[lang])], dtype=float)

    def shares(x):
        return x / x.sum()

    def information(p, middle):
        return sum(a * np.log2(a / m) for a, m in zip(p, middle) if a > 0)

    judged = [i for i, r in report.items() if r.word_distance is not None and not r.base_failed]
    assert len(judged) > 100
    for i in judged:
        others = sum(counts[j] for j, r in report.items() if j != i and not r.base_failed and texts[j][0] == texts[i][0])
        p, q = shares(counts[i]), shares(others)
        expected = np.sqrt((information(p, (p + q) / 2) + information(q, (p + q) / 2)) / 2)
        assert report[i].word_distance == pytest.approx(expected, abs=1e-6)


def test_clean_texts_in_rare_languages_are_kept(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").limit(300)
    # Made-up texts in a script without case and in a language that no other text has.
    rows = [(-1 - n, " ".join(f"{w}{chr(a + i % 20)}{chr(a + i // 20)}" for i in range(200)), lang) for n, (w, a, lang) in enumerate([("ภา", 0x0E01, "th"), ("wo", 0x61, "pl")])]
    report = quality_report(table.union(spark.createDataFrame(rows, table.schema)))
    assert {r.doc_id: r.kept for r in report.where("doc_id < 0").collect()} == {-1: True, -2: True}


def test_archive_gives_back_every_page(spark):
    long = "<p>é</p>" * 30
    pages = {1: "x", 2: "x", 3: long, 4: long, 5: None, 6: ""}
    table = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", h, "x") for i, h in pages.items()], "page_id long, url string, html string, digest string")
    found = {r.page_id: r for r in archive_round_trip(table, run_folder(spark, "archive")).collect()}
    assert set(found) == set(pages)
    for i, html in pages.items():
        body = (html or "").encode()
        assert bytes(found[i].payload) == body and found[i].payload_bytes == len(body)
        assert found[i].payload_digest == hashlib.sha256(body).hexdigest()
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 3) if i == 4 else ("response", None))
        assert "\r\nX: y" not in found[i].header


def test_best_fit_takes_the_tightest_window():
    window, offset, used = best_fit(np.array([6, 7, 3, 4]), 10)
    assert used == 2 and window[0] == window[3] and window[1] == window[2]
    assert offset.tolist() == [0, 0, 7, 6]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=60))
def test_windows_never_overflow_or_overlap(lengths):
    window, offset, used = best_fit(np.array(lengths), 16)
    for w in range(used):
        own = sorted((offset[i], lengths[i]) for i in range(len(lengths)) if window[i] == w)
        assert own and [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert sum(n for _, n in own) <= 16


def plain_ids(text: str | None, end: int) -> list[int]:
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return own.encode(text or "", add_special_tokens=False).ids + [end]


def test_packed_pieces_hold_every_id_once(docs):
    pieces = pack_documents(docs, length=64).collect()
    for i, text in TEXTS.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == plain_ids(text, 1) and own[0].doc_tokens == len(ids)
    fill = Counter()
    for p in pieces:
        fill[p.sequence_id] += p.length
    assert max(fill.values()) <= 64


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 10_000), max_size=700).map(sorted))
def test_elias_fano_round_trip(values):
    packed = EliasFano(EliasFano.pack(np.array(values, dtype=np.int64)))
    assert packed.values().tolist() == values
    assert [packed.select(i) for i in range(0, len(values), 37)] == values[::37]


def test_token_files_give_back_every_document(spark, docs):
    folder = run_folder(spark, "tokens")
    write_tokens(docs, folder)
    before = 0
    for r in read_tokens(spark, folder).orderBy("doc_id").collect():
        ids = plain_ids(TEXTS[r.doc_id], 2)
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == ids and (r.start, r.n_tokens) == (before, len(ids))
        before += len(ids)


def test_secrets_in_layers(docs):
    # Made-up credentials.
    inner = base64.b64encode(gzip.compress(b"see password=hunter22 ok")).decode()
    twice = base64.b64encode(inner.encode()).decode()
    text = f'token="abcdefg" {inner} x {twice} q?token%3Dabcdef%67h AKIA{"A" * 16} token=token:abcdefg'
    plain, spans = find_secrets(text)
    assert plain == [(0, 0, 14), (text.index("AKIA"), 1, text.index("AKIA") + 20)]
    covered = {text[a:b] for a, _, b in spans}
    assert {inner, twice, "token%3Dabcdef%67h"} <= covered and set(plain) <= set(spans)
    assert redacted(text).count("[assign]") == 4 and redacted(None) is None
    apart = "my password: %68unter%32%32 and \\x74oken = abcdefg"
    assert {apart[a:b] for a, _, b in find_secrets(apart)[1]} == {"password: %68unter%32%32", "\\x74oken = abcdefg"}
    assert scan_secrets(docs).where("size(spans) > 0").count() == 0


def test_secrets_in_wrapped_and_shifted_base64():
    # Made-up credentials.
    noise = " ".join(hashlib.sha256(str(i).encode()).hexdigest()[:9] for i in range(60))
    packed = base64.b64encode(gzip.compress(f"{noise} password=hunter22 {noise[:99]}".encode())).decode()
    for width in (64, 76):
        for end in ("\n", "\r\n"):
            block = end.join(packed[i : i + width] for i in range(0, len(packed), width))
            for before, after in (("", ""), ("see: ", " ok"), ("-----BEGIN CERTIFICATE-----\n", "\nthe end")):
                text = before + block + after
                assert any(a <= len(before) and b >= len(before + block) for a, _, b in find_secrets(text)[1]), (width, end, before)
    single = base64.b64encode(b"password=hunter22 ok").decode()
    for path in ("https://a.io/x/", "https://a.io/xy/", "https://a.io/some/longer/path/"):
        assert [(a, b) for a, _, b in find_secrets(path + single)[1]] == [(len(path), len(path + single))], path
    for odd in ("\xa0", "\u3000", "\x07"):
        run = base64.b64encode(f"my{odd}key password=hunter22".encode()).decode()
        assert find_secrets(run)[1] == [(0, 0, len(run))]


def test_search_time_grows_with_the_length_of_an_encoded_run():
    def seconds(size):
        run = base64.b64encode(np.random.default_rng(1).bytes(size)).decode()
        start = time.perf_counter()
        assert find_secrets(f"image {run} end") == ([], [])
        return time.perf_counter() - start

    # Decoding the rest again after each slash would take sixteen times as long.
    assert seconds(1_200_000) < 10 * seconds(300_000)


def test_secret_behind_much_text_is_found():
    # A made-up credential behind 65 MB of text, one on the border of two pieces, and one in a cut-off stream.
    start, secret = b"the mill by the river. ", b"password=hunter22 "
    for text, cut in ((start * 2_900_000 + secret, None), (b"x " * (PIECE // 2 - 4) + secret + start, None), (secret + start * 50, -9)):
        run = base64.b64encode(gzip.compress(text)[:cut]).decode()
        assert find_secrets(run) == ([], [(0, 0, len(run))])


def test_plain_secrets_equal_the_patterns(spark, sf001):
    patterns = {
        "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "(AKIA[A-Z0-9]+)",
        "hex": "([0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    found = {r.doc_id: sorted((s.start, s.end, s.kind) for s in r.plain) for r in scan_secrets(table).collect()}
    assert found == {
        i: sorted((*m.span(), kind) for kind, p in patterns.items() for m in re.finditer(p, text, re.ASCII) if len(m[1]) >= least[kind])
        for i, text in texts.items()
    }
    assert any(found.values())


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="%6%41\\ux0ab=:tokensecretAKI /+", max_size=80))
def test_secret_search_ends_and_keeps_plain_finds(text):
    plain, spans = find_secrets(text)
    assert set(plain) <= set(spans) and all(0 <= a < b <= len(text) for a, _, b in spans)


def test_ranking_separates_held_out_documents(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scores = rank_quality(table, labels.where("doc_id % 2 = 0")).join(labels, "doc_id").where("doc_id % 2 = 1").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scores]) > 0.95


def test_ranking_learns_from_every_label(spark, monkeypatch):
    # Made-up features: the last document alone is far from the others.
    rows = [(i, [float(i % 2)] + [0.0] * (ranking.N_FEATURES - 1), i % 2 == 1) for i in range(400)]
    rows.append((400, [1000.0] + [0.0] * (ranking.N_FEATURES - 1), True))
    known = spark.createDataFrame(rows, "doc_id long, features array<double>, good boolean")
    monkeypatch.setattr(ranking, "ROWS_PER_GROUP", 50)
    model = ranking.fit_ranking(known)
    assert model.mean[0] == pytest.approx(1200 / 401)
    assert model.weights[0] > 0 and -model.mean[0] * model.weights[0] < model.threshold < (1 - model.mean[0]) * model.weights[0]


def test_ranking_of_odd_tables(docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in rank_quality(docs, none).collect()} == {0.5}
    assert rank_quality(docs.limit(0), none).count() == 0


def test_language_model_counts_and_gain(spark, docs):
    training = docs.where("doc_id <> 3")
    counts = Counter(w for i, t in TEXTS.items() if i != 3 for w in [*folded(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(docs, training).collect():
        own = [*folded(TEXTS[r.doc_id]), None]
        base = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
    assert all(r.n_known == 0 for r in score_texts(docs, docs.limit(0)).collect())


@pytest.mark.parametrize("sent", [0, 0.01])
def test_class_model_equals_a_plain_version(spark, docs, monkeypatch, sent):
    """Rare words' classes and all scores, with rare words sent to the tasks and joined."""
    monkeypatch.setattr(brown, "SENT_SHARE", sent)
    training = docs.where("doc_id <> 3")
    model = brown.fit_classes(training)
    lexicon, n = model.lexicon, brown.CLASSES
    joined = {r["word"]: r["class"] for r in model.rest.collect()}
    assert joined

    def read(text):
        """Hash, class as the word before, and class as the word to predict, of each token and the end."""
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        hashes, endings, _ = brown.token_stream(data, np.array([0, len(data)]))
        before = model.classes[brown.token_types(hashes, endings, lexicon)]
        own = [joined.get(int(h), b) for h, b in zip(hashes.view(np.int64), before, strict=True)]
        return hashes.view(np.int64).tolist(), [model.end_class, *before.tolist()], own

    counts, pairs, sides, kinds = Counter(), np.zeros((n, n)), np.zeros((n, n)), {}
    around = {}
    for text in (t for i, t in TEXTS.items() if i != 3):
        hashes, before, own = read(text)
        for i, (word, kind) in enumerate(zip(hashes, own, strict=True)):
            counts[word] += 1
            kinds[word] = kind
            pairs[before[i], kind] += 1
            sides[before[i], before[i + 1]] += 1
            around.setdefault(word, []).append((before[i], before[i + 2] if i + 2 < len(before) else None))
    affinity = brown.class_affinity(sides)
    for word, kind in joined.items():
        gain = sum(affinity[a] + affinity[:, b] for a, b in around[word])
        assert gain[kind] == pytest.approx(gain.max())

    total, size, members = sum(counts.values()), pairs.sum(axis=0), Counter(kinds.values())
    scores = {r.doc_id: r.score for r in score_texts(docs, training).collect()}
    for doc_id, text in TEXTS.items():
        expected = 0
        for word, a, b in zip(*read(text)[:1], read(text)[1][:-1], read(text)[2], strict=True):
            follow = (pairs[a, b] + size[b] / total + 1e-6) / (pairs[a].sum() + 1 + n * 1e-6)
            share = brown.CLASS_WEIGHT * follow / (size[b] + members[b] + 1) + (1 - brown.CLASS_WEIGHT) / (total + len(counts) + 1)
            expected += np.log10((counts[word] + 1) * share)
        assert scores[doc_id] == pytest.approx(expected)


def test_common_subsequence():
    assert common_subsequence(np.array([1, 2, 3, 2]), np.array([2, 9, 3, 2, 1])) == 3


def test_short_benchmark_texts_are_found_only_word_for_word(spark, docs):
    bench = spark.createDataFrame([(1, "the"), (2, "fox and the lazy dog walk"), (3, "fox in the old dog river"), (4, None)], "item_id long, text string")
    table = docs.select("doc_id", "text")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(table, bench).collect()} == {(9, 2)}
    assert {r.item_id for r in short_benchmark_items(bench).collect()} == {1, 4}


def test_paraphrased_benchmark_text_is_found(spark, docs):
    rng = np.random.default_rng(5)
    item = [f"fact{n}" for n in rng.integers(0, 10**6, 30)]
    changed = [w for i, w in enumerate(item) if i not in (4, 11, 19)]
    rows = [(100, "intro text " + " ".join(changed) + " and more", "en", "", ""), (101, " ".join(item[:8]), "en", "", "")]
    table = docs.union(spark.createDataFrame(rows, docs.schema))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (None, "x")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_benchmark_passages(table, bench).collect()] == [(100, 1)]
    assert find_benchmark_passages(table, bench.limit(0)).count() == 0


def test_items_without_their_rarest_words_are_found(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    bench = spark.read.parquet(f"{sf001}/benchmark.parquet")
    texts = [words(r.text) for r in table.orderBy("doc_id").limit(200).collect()]
    seen = Counter(w for t in texts for w in {w.lower() for w in t})
    passages, rows, wanted = cut_passages(bench.toPandas()), [], set()
    for n, item in enumerate(bench.collect()):
        # Made-up paraphrase: the rarest fifth of the item's words is replaced, and the rest put into a document.
        changed = words(item.text)
        for i in sorted(range(len(changed)), key=lambda i: seen[changed[i].lower()])[: len(changed) // 5]:
            changed[i] = f"other{n}x{i}"
        host = texts[n % len(texts)]
        rows.append((-1 - n, " ".join([*host[: n % 50], *changed, *host[n % 50 :]])))
        own = word_hashes(*text_buffer(pa.array([" ".join(changed)])))[0]
        for number, passage, answer in zip(*passages):
            shared, told = common_subsequence(passage, own), common_subsequence(passage[answer:], own)
            if number == item.item_id and shared >= 0.6 * len(passage) and told >= 0.5 * (len(passage) - answer):
                wanted.add((-1 - n, item.item_id))
    found = find_benchmark_passages(table.union(spark.createDataFrame(rows, table.schema)), bench).collect()
    assert len(wanted) > 30 and wanted <= {(r.doc_id, r.item_id) for r in found}


def test_checksum_of_ids_matches_zlib(docs):
    row = docs.where("doc_id = 7").select(F.crc32(F.col("doc_id").cast("string").cast("binary")).alias("c")).first()
    assert row.c == zlib.crc32(b"7")
