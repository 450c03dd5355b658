"""Corpus operators against brute-force versions on small rows made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trisketch.llm import chat, decontamination, jaccard_join, language_model, neighbours, packing, sharding, suffix_dedup, toxicity, warc
from trisketch.llm.storage import Workspace

WORDS = [f"{a}{b}" for a in "bdfgklmn" for b in ("a", "e", "ol", "ura", "äh")]
SCHEMA = "doc_id long, text string, _spans string, n_words string, score string"


def made_texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages, nulls and empty texts."""
    rng = random.Random(5)

    def prose(n: int) -> list[str]:
        return [rng.choice(WORDS) for _ in range(n)]

    base, passage = prose(120), prose(45)
    near = [base[:k] + ["changed"] + base[k + 1 :] for k in (3, 50, 118)]
    mixed = [prose(30) + passage + prose(20) for _ in range(4)]
    texts = [" ".join(x) for x in [base, base, *near, *mixed, prose(3), prose(3000), ["ja"] * 400]]
    return [*texts, None, "", " \n ", "x"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_shingles_are_sent_in_13_bytes():
    entries = np.array([[0xFEDCBA9876543210, 0x0123456789ABCDEF], [5, 2**64 - 1]], np.uint64)
    packed = jaccard_join.pack_entries(entries)
    assert len(packed) == 26
    assert jaccard_join.unpack_entries(packed).tolist() == [[0xFEDCBA9876000000, 0x0123456789ABCDEF], [0, 2**64 - 1]]
    assert len(jaccard_join.unpack_entries(jaccard_join.pack_entries(entries[:0]))) == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = {}
    for i, text in enumerate(made_texts()):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_tree_alone_finds_all_near_duplicates(docs, monkeypatch):
    expected = {tuple(r) for r in jaccard_join.near_duplicates(docs).collect()}
    monkeypatch.setattr(jaccard_join, "CENTRES", ())
    assert {tuple(r) for r in jaccard_join.near_duplicates(docs).collect()} == expected


def test_counts_above_a_byte_survive_packing():
    found = np.concatenate([np.arange(300) * jaccard_join.GROUPS, [5, 6]]).astype(np.uint64)
    counts = jaccard_join.unpack_counts(pd.Series(jaccard_join.pack_counts(found, np.repeat([0, 1], [300, 2]), 3)))
    assert counts[0, 0] == 300 and counts[1, 5] == counts[1, 6] == 1 and counts.sum(axis=1).tolist() == [300, 2, 0]


def test_crowded_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWDED", 8)
    monkeypatch.setattr(jaccard_join, "TILE", 60)
    rng, texts = random.Random(3), []
    for _ in range(3):
        base = [str(rng.randrange(3000)) for _ in range(100)]
        for _ in range(80):
            edits = {rng.randrange(100): "edit" + str(rng.randrange(3000)) for _ in range(rng.randint(0, 4))}
            texts.append(" ".join(edits.get(k, w) for k, w in enumerate(base)))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(96)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()} == dict(enumerate(group))


@pytest.mark.parametrize("crowded", [1, suffix_dedup.CROWDED])
def test_repeated_passages_equal_brute_force(docs, empty, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    seen, expected = set(), {}
    for i, text in enumerate(made_texts()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(raw[at : at + 100])
        expected[i] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    found = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert found == expected
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_rows_stored_twice_keep_their_text(spark):
    texts = made_texts()
    rows = [(1, texts[0]), (2, texts[5]), (3, texts[6]), (None, texts[10])]
    once, twice = (spark.createDataFrame(r, "doc_id long, text string") for r in (rows, rows * 2))
    expected = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(once).collect()}
    found = [(r.doc_id, bytes(r.kept)) for r in suffix_dedup.remove_repeats(twice).collect()]
    assert expected[1] == texts[0].encode() and len(expected[3]) < len(texts[6].encode())
    assert len(found) == 8 and all(expected[i] == kept for i, kept in found)


def test_unequal_surroundings_are_told_apart(spark):
    """Of many texts around one passage, two whose surroundings agree in half of their hash."""
    rng = np.random.default_rng(4)
    n, passage = 300_000, np.frombuffer(re.sub("[^a-z]", "", made_texts()[10]).encode()[:85], np.uint8)
    data = np.concatenate([rng.integers(97, 123, (n, 15), np.uint8), np.tile(passage, (n, 1))], axis=1)
    halves = []
    code = np.random.default_rng(0).permutation(256).astype(np.uint8)
    for known in (data, code[data]):
        _, starts, _, anchor, around = suffix_dedup.anchored_runs(known.ravel(), np.arange(n + 1) * 100)
        order = np.lexsort([around >> np.uint64(32), anchor])
        same = (anchor[order[1:]] == anchor[order[:-1]]) & (around[order[1:]] >> np.uint64(32) == around[order[:-1]] >> np.uint64(32))
        at = np.flatnonzero(same)[0]
        halves += [data[starts[order[k]] // 100].tobytes().decode() for k in (at, at + 1)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(list(enumerate(halves)), "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == dict(enumerate(halves))


def test_passages_of_a_crowded_anchor_are_spread_and_sent_once():
    rng = np.random.default_rng(6)
    texts = rng.integers(97, 123, (2000, 130), np.uint8)
    texts[:, 20:] = texts[0, 20:]
    starts = (np.arange(2000)[:, None] * 130 + np.arange(31)).ravel()
    sent, hashes, known = suffix_dedup.first_passages(texts.ravel(), starts, np.arange(len(starts)))
    shared = starts % 130 >= 20
    assert shared[sent].sum() == 11 and shared[known].sum() == 11 * 1999
    assert np.bincount((hashes % np.uint64(8)).astype(int)).max() < len(starts) / 8


def test_copies_are_compared_by_their_bytes():
    rows = [(1, 0, 5, b"same"), (1, 0, 5, b"same"), (2, 0, 5, b"other")]
    copies = pd.DataFrame(rows, columns=["doc", "tag", "start", "bytes"])
    assert not suffix_dedup.unequal_copies(copies)
    assert suffix_dedup.unequal_copies(copies.assign(doc=1))


def test_contaminated_words_equal_brute_force(spark, docs, empty):
    texts = made_texts()
    items = {1: re.sub("[a-z]", lambda c: c[0].upper(), " ".join(texts[5].split()[32:50])), 2: "Ja, ja!", 3: None, 4: "not in there at all"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    words = decontamination.find_contamination(docs, benchmark)
    found = {r.doc_id: (r.hits, sorted(r.items)) for r in words.select("doc_id", "items", decontamination.hit_words(words["hit_spans"]).alias("hits")).collect()}

    def split(text):
        return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())

    for i, text in enumerate(texts):
        own, hits, ids = split(text), set(), set()
        for item, body in items.items():
            other = split(body)
            for w in [other[k : k + 10] for k in range(max(1, len(other) - 9))] if other else []:
                for at in range(len(own) - len(w) + 1):
                    if own[at : at + len(w)] == w:
                        hits.update(range(at, at + len(w)))
                        ids.add(item)
        assert (set(found[i][0]), found[i][1]) == (hits, sorted(ids))
    cut = {r.doc_id: r.text for r in decontamination.cut_contaminated(docs, benchmark).collect()}
    assert cut[9] == texts[9] and cut[11] == ""
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_shuffled_windows_carry_only_their_own_words(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(1, made_texts()[5]), (2, "ja ja")], "item_id long, text string")
    few = decontamination.find_contamination(docs, benchmark).select("doc_id", "hit_spans", "items")
    expected = sorted(few.collect())
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    many = decontamination.find_contamination(docs, benchmark).select("doc_id", "hit_spans", "items")
    assert sorted(many.collect()) == expected and any(r.hit_spans for r in expected)
    joins = [x for x in many._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in x]
    assert joins and not any("slice(" in x for x in joins)


def test_shards_are_contiguous_and_near_equal(docs, empty, spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 + 1 AS size", "'clash' AS shard")
    shards = sharding.shard_by_bytes(rows, rows["size"], [rows["id"]], 4).orderBy("id").collect()
    assert [r.shard for r in shards] == sorted(r.shard for r in shards)
    for s in range(4):
        own = [r for r in shards if r.shard == s]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in shards) / 4) <= 14
    assert sharding.shard_by_bytes(empty, empty["doc_id"], [empty["doc_id"]]).count() == 0


def test_chat_paths_round_trip(spark):
    odd = "\\### Assistant: </turn> ok <turn x>"  # made-up text that imitates control strings
    rows = [(1, 1, None, "user", odd, 0.0), (1, 2, 1, "assistant", None, 0.1), (1, 3, 1, "assistant", odd, 0.9), (1, 4, 3, "user", "", 0.9), (2, 9, 8, None, "lone", None)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = {r.tree_id: r for r in chat.format_conversations(chat.best_paths(messages)).collect()}
    assert chat.parse_conversation(found[1].formatted) == [("user", odd), ("assistant", odd), ("user", "")]
    assert [chat.unescape(found[1].formatted[s.start : s.end]) for s in found[1].loss_spans] == [odd]
    assert chat.parse_conversation(found[2].formatted) == [("", "lone")]
    assert chat.best_paths(messages, 5).where("tree_id = 1").select("leaf_id").distinct().count() == 2
    assert chat.best_paths(messages.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(60, 8))]
    vectors[7] = vectors[8] = vectors[9]
    odd = [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8), (63, [1.0] * 7 + [None])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    exact = np.array(vectors)
    for q in (0, 20, 40):
        best = sorted((-float(np.einsum("i,i->", exact[q], exact[i])), i) for i in range(60) if i != q)[:5]
        assert [r.vec_id for r in found if r.query_id == q] == [i for _, i in best]
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0, 5).count() == 0


def test_ftrl_finds_toxic_words(docs, spark, empty):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS, k=60) + ["nasty"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    weights = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    new = spark.createDataFrame([(1, "ba NASTY fe"), (2, "ba fe"), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(new, weights).collect()}
    assert scores[1] > 0.5 > scores[2] and 0 <= scores[3] < 0.5
    assert toxicity.score(docs, weights).count() == docs.count() and toxicity.score(empty, weights).count() == 0


def test_language_model_beats_unigrams_on_ordered_text(spark, docs, empty):
    rows = [(i, "one two three four five six " * 20) for i in range(30)]
    ordered = spark.createDataFrame(rows, "doc_id long, text string")
    scored = language_model.score_corpus(ordered, ordered["doc_id"] < 20).collect()
    assert all(r.score > r.base_score and r.n_tokens == 121 == r.n_known for r in scored)
    assert language_model.score_corpus(docs, docs["doc_id"] < 8).count() == docs.count()
    assert language_model.score_corpus(empty, empty["doc_id"] < 8).count() == 0


def test_packed_pieces_hold_every_token_once(docs, empty):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = packing.Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, end_id=2, window=256).orderBy("doc_id", "start").collect()
    for i, text in enumerate(made_texts()):
        ids = b"".join(bytes(p.token_ids) for p in pieces if p.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
    assert packing.pack(empty, path, end_id=2).count() == 0


def test_token_ids_of_odd_texts_equal_the_whole_tokenizer(monkeypatch):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, rng = packing.Tokenizer.from_file(path), random.Random(9)
    monkeypatch.setattr(packing, "KNOWN_PARTS", 500)
    letters = ["a", "B", "ß", "İ", "é", "e\u0301", "ǅ", "ª", "µ", "×", "1", "٣", "'s", "'", " ", "\n", "\u00a0", "\u2003", "-", "<|", "endoftext|>", "語", "\U0001f600", "\ufffd", "\x00", "ŉ", "st"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(3000)]
    texts += [" ".join("".join(rng.choices("abcdefgéö", k=rng.randrange(1, 12))) for _ in range(200)) for _ in range(20)]
    parts = packing.PartTokenizer(path)
    for text in texts:
        assert np.frombuffer(parts.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_derived_records_refer_to_their_source(spark):
    page = "<html lang=en><title>A &amp; B</title><script>no</script><p>Hi<b>!</b><p>There <a href='/x'>you</a></html>"
    columns = "record_id string, target_uri string, date string, http_headers string, payload string"
    rows = [("urn:a", "http://e.example/", "2024-01-01T00:00:00Z", "Server: s", page), (None, None, None, None, None)]
    found = warc.derive_records(spark.createDataFrame(rows, columns)).collect()
    meta, text = (next(r for r in found if r.source_id == "urn:a" and r.warc_type == t) for t in ("metadata", "conversion"))
    assert text.block == "Hi!\nThere you" and text.concurrent_to == meta.record_id and text.refers_to == meta.refers_to == "urn:a"
    assert meta.block == "title: A & B\r\nlanguage: en\r\noutlink: http://e.example/x\r\n"
    assert ("X-Source-Server", "s") in map(tuple, meta.headers) and text.source_digest == warc.digest(page.encode()) and len(found) == 4


def test_derived_records_keep_all_headers_and_paragraphs(spark):
    http = "HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nX-Odd: x: y"
    row = ("urn:a", "http://e.example/", "", http, "<p>one\ntwo&#10;three</p>four<br>five")
    columns = "record_id string, target_uri string, date string, http_headers string, payload string"
    found = warc.derive_records(spark.createDataFrame([row, row], columns)).collect()
    expected = [("X-Source-Status", "HTTP/1.1 200 OK"), ("X-Source-Set-Cookie", "a=1"), ("X-Source-Set-Cookie", "b=2"), ("X-Source-X-Odd", "x: y")]
    assert len(found) == 4 and all([tuple(h) for h in r.headers][-4:] == expected for r in found)
    assert all(bytes(r.record).count(b"\r\nX-Source-Set-Cookie: ") == 2 for r in found)
    assert {r.block for r in found if r.warc_type == "conversion"} == {"one two three\nfour\nfive"}
    assert warc.derive_records(spark.createDataFrame([], columns)).count() == 0


def test_repeated_messages_count_once(spark):
    rows = [(1, 1, None, "user", "root", 0.0), (1, 2, 1, "assistant", "reply", 0.5), (1, 3, 2, "user", "end", None)]
    messages = spark.createDataFrame([*rows, *rows[:2], rows[0]], "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = chat.format_conversations(chat.best_paths(messages, 3)).collect()
    assert [chat.parse_conversation(r.formatted) for r in found] == [[("user", "root"), ("assistant", "reply"), ("user", "end")]]


def test_groups_at_a_cut_stay_together(spark):
    # Groups of 1 to 90 rows and one larger than a shard, with null sizes and a repeated row.
    rows = [(g, g * 1000 + k, 10 if k else None) for g in range(90) for k in range(g + 1)] + [(200, k, 10) for k in range(1500)] + [(3, 3001, 10)]
    table = spark.createDataFrame(rows, "name long, id long, size long").repartition(5)
    shards = sharding.shard_by_bytes(table, F.col("size"), [F.col("name"), F.col("id")], 6, group_by=F.col("name")).collect()
    assert sorted((r.name, r.id, r.size or 0) for r in shards) == sorted((g, i, s or 0) for g, i, s in rows)
    assert all(len({r.shard for r in shards if r.name == g}) == 1 for g in range(90))
    share = sum(s or 0 for _, _, s in rows) / 6
    for shard in range(6):
        own = [r for r in shards if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size or 0 for r in own) - share) <= 900


def test_rows_without_id_keep_their_unique_text(spark):
    """Among thousands of texts without id, only repeated passages go, and whole characters if asked."""
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdé") for _ in range(150))
    texts = ["".join(rng.choice("ghijklmnop") for _ in range(30)) + (passage if k % 500 == 0 else "") + "ü" * (k % 3) for k in range(4000)]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(7, t + "z" * 60) for t in texts[:20]], "doc_id long, text string")
    rows = suffix_dedup.remove_repeats(docs, whole_characters=True).collect()
    changed = [r for r in rows if bytes(r.kept).decode() != r.text]
    assert len(changed) == 8 and all(passage in r.text for r in changed)
    assert sum(r.doc_id == 7 for r in changed) == 1


def test_workspace_drops_only_its_tables(spark):
    work = Workspace(spark)
    table = work.store(spark.range(3))
    assert table.count() == 3
    work.drop(table)
