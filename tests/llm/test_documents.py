"""Document operations against brute-force versions, on small tables made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash

import corpus_pipeline
from tripscope.llm import bpe, components, fingerprints, incidence, language_id, mixing, ngram_join, repeated_text, sharding
from tripscope.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, label string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in "ka lo mi ne ru ta vo su".split() for b in "de fi ga ho ju pe sa wy".split()]


def made_up_rows() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, empty, null and odd ones."""
    r = random.Random(3)
    words = lambda n: r.choices(VOCABULARY, k=n)
    base, passage = words(120), words(40)
    texts = [" ".join(words(r.choice([1, 4, 5, 30, 90]))) for _ in range(25)]
    texts += [" ".join(base)] * 4 + [" ".join(base[:i] + ["other"] + base[i + 1 :]).upper() for i in (10, 50, 119)]
    texts += [" ".join(words(20) + passage + words(20)) for _ in range(4)]
    texts += [None, None, "", " \t\n", "x", "...", "a b c d", "A b c D", "漢字 ß\x0b🙂 é", "ab " * 3000, "long" * 3000]
    return [
        (i * 3, t, ["en", "fr", None][i % 3], ["b", "a", None, "ä", "b"][i % 5], None if t is None else len(t), "clash", None)
        for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


OPERATIONS = {
    "shard": sharding.shard_documents,
    "similar": ngram_join.similar_components,
    "first_of_similar": ngram_join.first_of_each_component,
    "tokens": lambda d: bpe.round_trip(d, tokenizer_file()),
    "language": language_id.identify_documents,
    "fingerprint": fingerprints.fingerprint_documents,
    "repeats": repeated_text.remove_repeated_passages,
    "cut_repeats": repeated_text.cut_repeats,
    "mix": mixing.mix_documents,
    "repeat": mixing.repeat_documents,
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_empty_table(spark, name):
    assert OPERATIONS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", ["shard", "similar", "tokens", "language", "fingerprint", "repeats", "mix"])
def test_repeated_rows_and_null_ids(spark, rows, name):
    odd = [*rows[:6], *rows[:6], (None, "no id here", None, None, None, None, None)]
    found = OPERATIONS[name](spark.createDataFrame(odd, SCHEMA)).collect()
    assert len(found) == (6 if name == "similar" else 13)  # groups have a row for each id
    assert {r["doc_id"] for r in found} >= {r[0] for r in rows[:6]}


def test_shards_and_slots(docs, rows):
    found = sharding.shard_documents(docs).collect()
    assert len(found) == len(rows)
    for shard in {r["shard"] for r in found}:
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))
    assert all(r["grown_shard"] in (r["shard"], 16) for r in found)
    sizes = {r[0]: len((r[1] or "").encode()) + 1 for r in rows}
    assert all(r["size"] == sizes[r["doc_id"]] for r in found)
    assert {r["doc_id"]: r["text_crc32"] for r in found} == {r[0]: zlib.crc32((r[1] or "").encode()) for r in rows}


def test_changed_weight_moves_rows_only_into_the_heavier_region(spark):
    from pyspark.sql import functions as F

    ids = spark.range(4000)
    before = {0: {0: {0: 1.0, 1: 1.0}, 1: {2: 1.0, 3: 1.0}}, 1: {2: {4: 1.0, 5: 1.0}}}
    after = {0: before[0], 1: {2: {4: 1.0, 5: 2.0}}}
    both = sharding.place(sharding.place(ids, before, F.col("id"), "old"), after, F.col("id"), "new").collect()
    moved = [r for r in both if r["old"] != r["new"]]
    assert moved and all(r["new"] == 5 for r in moved if r["old"] == 4) and all(r["new"] in (4, 5) for r in moved)


def test_similar_components(docs, rows):
    sets = {}
    for doc, text, *_ in rows:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_components(docs).collect()}
    assert found == {d: (len(sets[d]), component[d]) for d in sets}


def test_holders_that_share_only_boilerplate_are_not_paired(spark):
    from pyspark.sql import functions as F

    number = lambda value, name: F.lit(value).alias(name)
    boilerplate = spark.range(3000).select(F.col("id").alias("doc_id"), number(100, "size"), number(13, "at"), number(7, "gram"), F.col("id").alias("component"), number(0, "main"))
    near = boilerplate.where("doc_id < 3").withColumn("at", F.lit(5)).withColumn("gram", F.lit(8))
    larger = near.withColumn("doc_id", F.col("doc_id") + 5000).withColumn("component", F.col("doc_id")).withColumn("size", F.lit(112))
    pairs = ngram_join.pairs_across(boilerplate.union(near).union(larger.withColumn("gram", F.lit(9))).union(near.withColumn("gram", F.lit(9))), 80)
    found = {tuple(sorted(r)) for r in pairs.collect()}
    assert found == {(a, b) for x in ((0, 1, 2), (5000, 5001, 5002)) for a in x for b in x if a < b} | {(a, 5000 + b) for a in range(3) for b in range(3)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(i, 7) for i in range(8, 60)] + [(7, 7), (8, 7)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)}


def test_repeated_passages(docs, rows):
    first: dict[tuple, int] = {}
    for doc, text, *_ in rows:
        w = WORD.findall(text or "")
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), doc)
    expected = {}
    for doc, text, *_ in rows:
        w = WORD.findall(text or "")
        gone = {i + j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < doc for j in range(13)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected[doc] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_text.remove_repeated_passages(docs).collect()}
    assert found == expected and any(e[1] for e in expected.values())


def test_a_passage_in_all_documents_costs_a_block_one_entry_per_task():
    r = random.Random(4)
    entries = [(doc, gram) for doc in range(50) for gram in {7, *r.choices(range(60), k=9)}]
    r.shuffle(entries)
    docs, grams = np.array([e[0] for e in entries]), np.array([e[1] for e in entries], np.uint64)
    firsts, later = incidence.first_holders(docs, grams)
    least = {gram: min(d for d, g in entries if g == gram) for _, gram in entries}
    assert [bool(f) for f in firsts] == [least[g] == d for d, g in entries]
    assert [bool(x) for x in later] == [least[g] < d for d, g in entries]
    assert grams[firsts].tolist().count(7) == 1


@pytest.mark.parametrize("settle", [False, True])
def test_ngrams_are_told_apart_by_every_bit_of_their_hash(monkeypatch, settle):
    hashes = [5] + [5 | 1 << bit for bit in range(64)]
    monkeypatch.setattr(incidence, "row_grams", lambda texts, *_: iter([np.array([h], np.uint64) for h in [*hashes, 5]]))
    texts = pa.record_batch([pa.array(range(66)), pa.array(["made up"] * 66)], names=["doc_id", "text"])
    packed = pa.Table.from_batches(incidence._packer(13, False, False, 4, 1, False, settle)(iter([texts])))
    sort, shared = incidence._sorter(4, 1, repeated_text._earlier), set()
    for block in packed["block"].unique():
        for row in sort(packed.filter(pc.equal(packed["block"], block))).to_pylist():
            shared |= set(zip(np.frombuffer(row["docs"], np.int64).tolist(), np.frombuffer(row["grams"], np.uint64).tolist()))
    assert shared == {(1, 5), (3, 5), (65, 5)}  # documents 1 and 3 have the bits that 5 has already


def test_fingerprints(docs, rows):
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    texts = [r[1] or "" for r in rows]
    for (doc, *_), text, after in zip(rows, texts, texts[1:] + texts[:1]):
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        r = found[doc]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        assert (r["fingerprint"] == r["edited_fingerprint"]) or text != edited
    prints = {}
    for (doc, *_), text in zip(rows, texts):
        assert prints.setdefault(text, found[doc]["fingerprint"]) == found[doc]["fingerprint"]
    assert found[rows[25][0]]["near_next"] == 1 and found[rows[25][0]]["near_edited"] > 0.2


def plain_fingerprint(text: str) -> str:
    """The fingerprint of a text, step by step."""
    signed = lambda x: (x + (1 << 63)) % (1 << 64) - (1 << 63)
    mask = (1 << 24) - 1

    def hashed(*values) -> int:
        seed = 42
        for v in values:
            data = v.encode() if isinstance(v, str) else v.to_bytes(8 if isinstance(v, Long) else 4, "little", signed=True)
            seed = xxhash.xxh64_intdigest(data, seed)
        return signed(seed)

    words = re.split("[\\x20\\x09-\\x0D]+", text)
    counts: dict[int, int] = {}
    numbered = []
    for i in range(max(1, len(words) - 1)):
        name = hashed(*words[i : i + 2]) >> 24
        number = counts[name] = counts.get(name, -1) + 1
        numbered.append(hashed(Long(name), number) & ~mask | i)
    buckets: dict[int, list[int]] = {}
    for v in sorted(numbered):
        buckets.setdefault(v >> 58, []).append(v)
    picks = [v for held in buckets.values() for v in held[:2]]
    out = ""
    for bucket, held in buckets.items():
        other = (picks + picks[:1])[picks.index(held[0]) + 1]
        a, b = sorted((held[0], other), key=lambda v: v & mask)
        out += f"{(bucket % 64 << 32) | hashed(Long(a >> 24), Long(b >> 24)) & 0xFFFFFFFF:010X}"
    return out


class Long(int):
    """A number that is hashed as eight bytes."""


def test_fingerprints_match_a_plain_version(docs, rows):
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_documents(docs).collect()}
    assert found == {r[0]: plain_fingerprint(r[1] or "") for r in rows}


def test_fingerprints_of_short_texts_keep_their_order(spark):
    words = random.Random(6).sample([a + b for a in VOCABULARY for b in VOCABULARY[:9]], 80)
    texts = [" ".join(words), " ".join(words[40:] + words[:40]), " ".join(words[:79] + ["other"])]
    found = fingerprints.fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    parts = [{r["fingerprint"][i : i + 10] for i in range(0, len(r["fingerprint"]), 10)} for r in found.orderBy("doc_id").collect()]
    moved, changed = (len(parts[0] & p) / len(parts[0]) for p in parts[1:])
    assert moved < 0.7 < 0.9 < changed


def test_mix_meets_its_targets(docs, rows):
    found = {r["doc_id"]: r for r in mixing.mix_documents(docs).collect()}
    sizes: dict = {}
    for doc, text, _, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights, targets, left = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, float(sum(sizes.values()))
    while True:  # stop sources at their caps, share the rest again
        open_sources = [s for s in order if s not in targets]
        level = left / (sum(weights[s] for s in open_sources) or 1)
        over = [s for s in open_sources if level * weights[s] > 3 * sizes[s]]
        if not over:
            targets |= {s: level * weights[s] for s in open_sources}
            break
        for s in over:
            targets[s] = 3.0 * sizes[s]
            left -= targets[s]
    taken = dict.fromkeys(sizes, 0)
    for doc, text, _, source, *_ in rows:
        r = found[doc]
        assert r["taken"] <= 3 * r["size"] and r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(targets[source])
        taken[source] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    texts, words = {r[1] for r in rows}, dict.fromkeys(sizes, 0)
    for r in mixing.repeat_documents(docs).collect():
        assert r["text"] in texts  # whole
        words[r["source"]] += len(WORD.findall(r["text"]))
    largest = max(r["size"] for r in found.values())
    assert all(abs(words[s] - taken[s]) <= largest / 2 for s in sizes)


def test_bpe_matches_the_library(rows):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file(), encoding="utf-8") as f:
        own = bpe.Bpe(f.read())
    r = random.Random(9)
    texts = [x[1] or "" for x in rows] + ["a" * 900 + "=-" * 400, "x<|endoftext|> y", "don't'll \n\n  z", " " * 700]
    texts += ["".join(r.choices("aaab  \n'sé漢🙂\x1c\x85-=1٣", k=r.choice([3, 40, 400]))) for _ in range(300)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert memoryview(own.encode(text)).cast("i").tolist() == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False) == text
    for _ in range(300):  # ids that break characters apart
        ids = [r.randrange(50257) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_language_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language_id.identify_documents(docs).join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    judged = [r for r in found if r["held_out"] and r["lang"] and r["text"]]
    assert sum(r["lang"] == r["lang_pred"] for r in judged) >= 0.95 * len(judged)
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in found)


def test_texts_in_unknown_languages_are_rejected(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    strange = [
        "Η γρήγορη καφέ αλεπού πηδά πάνω από το τεμπέλικο σκυλί και μετά κοιμάται κάτω από το δέντρο",
        "Быстрая коричневая лиса прыгает через ленивую собаку и потом спит под деревом",
        "Szybki brązowy lis przeskakuje nad leniwym psem, a potem śpi pod drzewem przez całą noc",
        "敏捷的棕色狐狸跳过了懒狗然后在树下睡觉今天天气很好我们去公园散步",
    ]
    rows = spark.createDataFrame([(-1 - i, t, None, None, len(t)) for i, t in enumerate(strange)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(rows), "")
    lettered = docs.where("text rlike '\\\\p{L}'")
    assert kept.where("doc_id < 0").isEmpty() and kept.count() >= 0.999 * lettered.count()


def test_pipeline_drops_what_each_stage_should(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    clean = docs.where("lang = 'en' AND length(text) > 2000").orderBy("doc_id").limit(2).collect()
    copy, passage = clean[0].asDict() | {"doc_id": 10**6}, " ".join(clean[1].text.split()[:60])
    bearer = clean[1].asDict() | {"doc_id": 10**6 + 1, "text": f"{passage} and then its own end"}
    left = docs.union(spark.createDataFrame([copy, bearer], docs.schema))
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = corpus_pipeline.saved(stage(spark, left, ""), f"test-{name}")
        ids = {r["doc_id"] for r in left.select("doc_id").collect()}
        assert (copy["doc_id"] in ids) == (name == "language_id") and bearer["doc_id"] in ids
    assert left.where("doc_id = 1000001").first().text == "and then its own end"


def test_pipeline_stages_keep_the_columns(spark, docs, rows):
    left, names = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert left.columns == names
        left = corpus_pipeline.saved(stage(spark, left, ""), f"test-{name}")
    found = left.collect()
    assert found and all(r["decodes"] for r in found)
