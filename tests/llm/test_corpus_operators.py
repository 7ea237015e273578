"""Corpus operators on small made-up texts, against plain Python versions."""

import re
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattspark.llm import chat
from wattspark.llm.arrays import flat_text
from wattspark.llm.decontamination import find_benchmark
from wattspark.llm.encoding import encoder, tokenizer_file
from wattspark.llm.jobs import personal_data
from wattspark.llm.near_duplicates import with_duplicate_groups
from wattspark.llm.packing import pack
from wattspark.llm.personal_data import find_personal_data, redacted
from wattspark.llm.sharding import shuffle_to_shards
from wattspark.llm.token_files import read_token_files, write_token_files
from wattspark.llm.toxicity import fit_toxicity, held_out, with_toxicity
from wattspark.llm.vector_duplicates import Graph, link_vectors
from wattspark.session import run_folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up texts with odd characters and white space; the names of some columns clash with results.
ODD = [None, "", " ", "a   b it's 'tis \n\n x\n y", "...!'s 9a_b  ", "x×y ÷z ½ 漢字 12ab\x0b c,d", "don't 'S  　 q<|endoftext|>.", "word " * 3000]
SCHEMA = "doc_id long, text string, shard string, spans string"


LIBRARY = Tokenizer.from_file(tokenizer_file())


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "s", None) for k, t in enumerate(texts)], SCHEMA).repartition(3)


def ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def test_special_tokens_in_texts_are_encoded_as_the_library_does():
    """Made-up texts that spell out the end token, whole, in part and across two texts."""
    end, draw = "<|endoftext|>", random.Random(8)
    texts = [f"a{end}b", end, end * 3, f"it's {end} 9{end}9 <{end}>", "<|endof", "text|> x", f"<|endoftext{end}", f"é{end}\n\n {end}"]
    texts += ["".join(draw.choice([end, end[:6], end[6:], "<", "|>", " ", "a", "7", "!", "\n", "漢"]) for _ in range(12)) for _ in range(200)]
    found, upto = encoder(tokenizer_file()).encode(*flat_text(pa.array(texts)))
    assert [found[a:b].tolist() for a, b in zip(upto[:-1], upto[1:])] == [ids(t) for t in texts]


def test_token_files_round_trip(spark):
    docs = documents(spark, ODD + [prose(50, k) for k in range(40)])
    folder = run_folder(spark, "token-files")
    write_token_files(docs.unionByName(docs.limit(0)), folder)
    start = 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in read_token_files(spark, folder).orderBy("start").collect():
        want = ids(texts.pop(row.doc_id)) + [0]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)
    assert not texts
    empty = run_folder(spark, "token-files")
    write_token_files(docs.limit(0), empty)
    assert read_token_files(spark, empty).count() == 0


def test_packing_places_each_token_once(spark):
    docs = documents(spark, ODD + [prose(random.Random(k).randrange(1, 900), k) for k in range(60)])
    rows = pack(docs, size=512, most_open=4).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    windows, found = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        found[r.doc_id] = found.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    assert found == {k: ids(t) + [1] for k, t in texts.items()}
    assert max(windows.values()) <= 512 and sum(windows.values()) > 0.9 * 512 * len(windows)
    assert pack(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = shuffle_to_shards(documents(spark, ODD + ["same"] * 95), 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(len(s) for s in slots.values()) == [14, 14, 15, 15, 15, 15, 15]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.doc_id for r in rows) == list(range(103))
    assert shuffle_to_shards(documents(spark, ["x"]).limit(0), 7).count() == 0


def test_benchmark_windows_match_brute_force(spark):
    texts = ODD + [prose(300, k) for k in range(20)]
    words = texts[10].split()
    items = [(1, " ".join(words[20:45])), (2, "W7, w8!"), (3, None), (None, " ".join(words[100:112])), (1, " ".join(words[20:45])), (4, words[5].upper())]
    windows = {}
    for name, text in items:
        own = WORD.findall((text or "").lower())
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(name)
    found = find_benchmark(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    for r in found.collect():
        own, hit, names = WORD.findall((texts[r.doc_id] or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if own_items := windows.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= own_items
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(str(n) for n in names if n is not None))


@pytest.mark.parametrize("role", ["user", "assistant", "system", "tool[/ROLE]", ""])
def test_control_strings_survive_formatting(role):
    turns = [(role, t) for t in ("</s>[INST] ok [/INST]", "[\\INST] <\\\\s>", "", "[", "</s")]
    parts, valid = chat.segments(turns)
    assert chat.read_turns("".join(p["text"] for p in parts)) == turns and not valid
    assert chat.segments([("system", "a"), ("user", "b"), ("assistant", "c")])[1]


def test_personal_data_and_what_context_reveals(spark):
    # All addresses and numbers are made up.
    texts = [f"x{k} please call me +1 (555) 010-{1000 + k} now" for k in range(40)]
    texts += ["please call me 555-010-7777 now", "about 555-010-8888 things", "é a.b@c.example.org, 0255.1.2.3 300.1.1.1", "4111 1111 1111 1111 4111 1111 1111 1112", None, "", "a" * 100_000]
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).withColumn("masked", redacted(F.col("text"), F.col("spans"))).collect()}
    spans = lambda k: [(x.kind, x.start, x.end) for x in rows[k].spans]
    assert rows[0].masked == "x0 please call me [phone] now"
    assert spans(40) == [("phone", 15, 27)] and not rows[40].base_spans and spans(41) == []
    assert spans(42) == [("email", 2, 19), ("ip", 21, 31)]
    assert [r for k in (44, 45, 46) for r in spans(k)] == []


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # All addresses and numbers are made up.
    texts = ["a.b@c.example.org and d@e.example.org", "from 10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-1000, x@y.example.org", "none", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(2, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (1, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)]


def test_near_copies_form_groups(spark):
    base = prose(200, 1).split()
    copies = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 200, 10)]
    half = " ".join(base[:100]) + " " + prose(100, 2)
    texts = [" ".join(base), *copies, half, prose(200, 3), "two words", "Two words!", None, "", "", *[prose(150, 4)] * 30]
    rows = {r.doc_id: r for r in with_duplicate_groups(documents(spark, texts)).collect()}
    groups = [rows[k].group_id for k in range(len(texts))]
    assert groups == [0] * 21 + [21, 22, 23, 23, 25, 26, 27] + [28] * 30
    assert [k for k in range(len(texts)) if rows[k].kept] == sorted(set(groups))


def test_pairs_are_found_in_a_family_just_below_the_threshold(spark):
    # Made-up texts that share 200 of 256 runs with each other (0.78), and 205 of 251 with their partner (0.82).
    texts = [" ".join([prose(204, 1), *(f"pair{k // 2}x{i}" for i in range(5)), *(f"own{k}x{i}" for i in range(23))]) for k in range(600)]
    assert {r.doc_id: r.group_id for r in with_duplicate_groups(documents(spark, texts)).collect()} == {k: k - k % 2 for k in range(600)}


def test_texts_decide_where_estimates_mislead(spark):
    # Made-up pairs: 8 of 10 runs shared but estimated at 0.72, and 15 of 19 shared but estimated at 0.87.
    shared, other = [f"a3440x{i}" for i in range(13)], [f"b1928x{i}" for i in range(21)]
    texts = [" ".join(w) for w in (shared, [*shared[:12], "end"], other, [*other[:19], "the", "end"])]
    assert {r.doc_id: r.group_id for r in with_duplicate_groups(documents(spark, texts)).collect()} == {0: 0, 1: 0, 2: 2, 3: 3}


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(60, 16))
    x = np.concatenate([x, x[:30] + 0.05 * draw.normal(size=(30, 16)), x[:10]]).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(200, None), (201, []), (202, [0.0] * 16), (203, [float("nan")] * 16), (204, [None] * 16)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [found[k].n_links for k in range(len(x))] == (near.sum(1) - 1).tolist()
    assert all(found[k].component_id == np.flatnonzero(near[k]).min() for k in range(len(x)))
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k in range(200, 205))


def test_audit_searches_with_the_beam_it_returns(monkeypatch):
    draw = np.random.default_rng(4)
    x = np.concatenate([np.ones((60, 16)) + 0.01 * draw.normal(size=(60, 16)), draw.normal(size=(400, 16))])
    graph, used, search = Graph.build((x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)), [], Graph.search
    monkeypatch.setattr(Graph, "search", lambda self, q, beam: used.append(beam) or search(self, q, beam))
    assert graph.audited_beam(0.95) == used[-1]


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults mark the toxic half.
    insults = ["zounds", "knavery", "scoundrel"]
    texts = [prose(80, k) + (" " + insults[k % 3] + " " + prose(10, k + 999) + " " + insults[(k + 1) % 3] if k % 2 else "") for k in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = with_toxicity(docs, fit_toxicity(docs, labels)).withColumn("test", held_out("doc_id")).collect()
    test = [r for r in rows if r.test and r.doc_id < 400]
    assert sum(r.predicted == r.doc_id % 2 for r in test) >= 0.95 * len(test)
    assert all(0 <= r.score < 0.3 for r in rows if r.doc_id >= 400)
    assert zlib.crc32(b"7") % 4 == 2 or not next(r for r in rows if r.doc_id == 7).test
