"""Text operators on small made-up documents, compared with plain versions."""

import os
import random
import re
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm import attention, decontaminate, language, model, packing, passages, simhash, tokens, toxicity
from courtside.llm.batches import row_slices
from courtside.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, score string, ids string"


def corpus(seed: int = 1) -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, odd and empty ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh é", k=rng.randint(1, 8))).strip() or "a" for _ in range(300)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(5, 120))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=60))
    texts += [texts[0], texts[1], texts[0], f"{texts[2]} {shared}", f"{shared} {texts[3]}", f"x{shared}"]
    near = texts[4].split()
    near[len(near) // 2] = "changed"
    texts += [" ".join(near), None, "", "   ", "12 34", "ab" * 400, " ".join(words * 20), "A\n\nB  c\td <|endoftext|> 's", "none"]
    return [(3 * i + 7, t, "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_suffix_array_equals_sorted_suffixes():
    rng = np.random.default_rng(2)
    for _ in range(300):
        text = rng.integers(0, rng.integers(1, 6), rng.integers(0, 40))
        plain = text.tolist()
        assert suffix_array(text).tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])


def test_repeated_passages_equal_a_scan_of_all_windows(docs):
    found = {r["doc_id"]: r for r in passages.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc_id, text, *_ in corpus():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (bytes(found[doc_id]["kept"]), found[doc_id]["n_removed"]) == (kept, sum(gone))
        assert len(found[doc_id]["spans"]) == len(re.findall(b"\1+", bytes(gone)))


def test_a_row_that_stands_twice_keeps_its_text_once(spark):
    texts = {5: "a" * 3 + "".join(map(str, range(100))), 6: "\ufffd é" * 20, 7: None}
    rows = [(5, texts[5], "x"), (5, texts[5], "x"), (5, "other " + texts[5][:99], "x"), (6, texts[6], "x"), (7, None, "x")]
    found = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["source"])
    left = sorted((r["doc_id"], r["kept_text"]) for r in found.collect())
    assert left == [(5, ""), (5, texts[5]), (5, "other " + texts[5][:99]), (6, "\ufffd é"), (7, "")]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64)) if hashes else 0


def test_cutting_passages_needs_little_memory_whatever_the_batch():
    rows = 10_000
    texts = pa.array([f"{i} ".ljust(2_000, "x") for i in range(rows)])
    marks = pa.array([[{"start": 500, "stop": 900}]] * rows, passages._SPANS)
    carried = pa.array([{"lang": "en"}] * rows)
    batch = pa.RecordBatch.from_arrays([pa.array(range(rows)), texts, marks, carried], names=["doc_id", "text", "spans", "carried"])
    tracemalloc.start()
    removed = sum(pc.sum(part["n_removed"]).as_py() for part in passages._removed([batch]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert removed == 400 * rows
    assert most < texts.nbytes / 2


def test_simhash_groups_equal_comparing_all_pairs(docs, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 5)
    prints = {row[0]: plain_fingerprint(row[1]) for row in corpus()}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = simhash.simhash_groups(docs).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in rows} == {i: (prints[i], root[i]) for i in prints}


def test_thresholds_add_up_and_cost_least():
    costs = [{0: 5.0, 1: 9.0}, {0: 100.0, 1: 900.0}, {0: 4.0, 1: 5.0}, {0: 6.0, 1: 50.0}]
    assert simhash.allocate_thresholds(costs, 3) == [1, -1, 1, -1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_give_back_the_tokenizer_s_ids(spark, docs, tmp_path, name):
    path = str(tmp_path / "blocks")
    tokens.write_token_blocks(docs, path, tokenizer_file(name), end_id=2)
    rows = tokens.read_token_blocks(spark, path).orderBy("doc_id").collect()
    plain = Tokenizer.from_file(tokenizer_file(name))
    start = 0
    for row, (doc_id, text, *_) in zip(rows, corpus(), strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_odd_white_space_and_markers_give_the_tokenizer_s_ids(name):
    plain = Tokenizer.from_file(tokenizer_file(name))
    encoder, rng = tokens.WordEncoder(plain), random.Random(5)
    made_up = ["".join(rng.choices("xB.1 \n\t\r\u00a0\u2003\u3000\x85\x1c\x1f", k=rng.randint(1, 12))) for _ in range(3000)]
    for text in ["x \u00a0 \u00a0", "A <|ENDOFTEXT|> b", *made_up]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_without_end_don_t_fill_the_encoder(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_BYTES", 50_000)
    encoder, rng = tokens.WordEncoder(Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))), random.Random(6)
    for _ in range(300):
        encoder.encode("".join(rng.choices("天地玄黃宇宙洪荒", k=1500)))
        assert sum(4 * len(k) + len(v) for k, v in encoder.items()) <= 50_000


def test_memory_of_a_batch_goes_back_to_the_system():
    def resident() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    rows = row_slices([pa.record_batch({"text": ["a"]})])
    next(rows)
    made = [np.ones(5_000) for _ in range(3_000)]  # 120 MB in small pieces
    del made[:-1]
    before = resident()
    assert not list(rows)
    assert before - resident() > 80_000_000


def test_workers_don_t_keep_the_words_of_a_task(docs):
    """Packing leaves no words behind in the Python workers that later steps use."""
    file = tokenizer_file("byte_bpe_50k.json")
    assert packing.pack_sequences(docs, file).count()
    definition = Path(file).read_text(encoding="utf-8")

    def kept(batches):
        for batch in batches:
            yield pa.record_batch({"words": [len(tokens.word_encoder(definition))] * len(batch)})

    found = docs.sparkSession.range(0, 16, 1, 16).mapInArrow(kept, "words long").collect()
    assert {row["words"] for row in found} == {0}


@pytest.mark.parametrize("width", [1, 5, 8, 16, 17, 31])
def test_packed_ids_can_be_read_anywhere(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 101).astype(np.uint32)
    packed = tokens.pack(ids, width)
    assert len(packed) == -(-len(ids) * width // 8)
    for start, stop in ((0, 101), (13, 57), (100, 101), (5, 5)):
        assert tokens.unpack(packed, width, start, stop).tolist() == ids[start:stop].tolist()


def test_sequences_hold_every_token_once(docs):
    rows = packing.pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"), capacity=64, group_documents=20).collect()
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for doc_id, text, *_ in corpus():
        pieces = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == doc_id)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64


def test_languages_are_told_apart(spark):
    spoken = {"xx": "the quick brown fox and the lazy dog", "yy": "der schnelle braune fuchs und der hund"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(list(spoken.items()) * 3)]
    profiles = language.learn_profiles(spark.createDataFrame([*rows, (98, None, "xx"), (99, "abc", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "The dog, the fox!"), (2, "Der Hund und der Fuchs"), (3, None), (4, ""), (5, "12 ?")], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_language(asked, profiles).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in found.values())
    assert {r["lang_pred"] for r in language.identify_language(asked, {}).collect()} == {"und"}


def test_leaks_are_found_despite_replaced_words(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    item = words[:30]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = {1: words[200:260], 2: words[200:220] + item + words[230:250], 3: changed, 4: words[:6] + words[300:330], 5: []}
    rows = [(i, " ".join(t).upper(), "x") for i, t in texts.items()] + [(6, None, "x")]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (0, " ".join(item)), (1, None), (2, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string, item_id string"), benchmark)
    assert {r["doc_id"]: r["item_ids"] for r in found.collect()} == {2: [0], 3: [0]}


def test_toxicity_is_learned_from_terms(spark):
    rng = random.Random(4)
    plain = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(2400):
        toxic = i % 3 == 0
        rows.append((i, " ".join(rng.choices(plain, k=20) + (["insulted"] if toxic else [])), int(toxic)))
    model_ = toxicity.learn_toxicity(spark.createDataFrame([*rows, (9990, None, 0), (9991, "x", None)], "doc_id long, text string, toxic int"))
    asked = spark.createDataFrame([(1, "w1 w2 insulted w3"), (2, "w1 w2 w3"), (3, None), (4, "")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(asked, model_).collect()}
    assert score[1] > 0.5 > max(score[2], score[3], score[4])


def test_language_model_scores(docs, monkeypatch):
    monkeypatch.setattr(model, "FREQUENT_WORDS", 20)
    learn = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    found = {r["doc_id"]: r for r in model.score_texts_of(docs, learn, tokenizer_file("word_bpe_49k.json")).collect()}
    texts = {i: [*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), None] for i, t, *_ in corpus()}
    counts: dict = {}
    for i, words in texts.items():
        for w in words if zlib.crc32(str(i).encode()) % 10 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, words in texts.items():
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_network_is_trained_on_every_text(docs, monkeypatch):
    monkeypatch.setattr(model, "TASK_TOKENS", 500)
    fit, calls = model.fit_network, []

    def kept(*given):
        calls.append((given, fit(*given)))
        return calls[-1][1]

    monkeypatch.setattr(model, "fit_network", kept)
    model.model_scores(docs.select("doc_id", "text", F.lit(True).alias("learn")), tokenizer_file("word_bpe_49k.json"))
    (_, stats, counts, *_), network = calls[0]
    moved = (network.parts["embed"] != attention.Attention.new(len(network.parts["embed"]), stats.after).parts["embed"]).any(axis=1)
    assert np.flatnonzero(moved).tolist() == np.unique(stats.inputs[counts > 0]).tolist()


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert passages.remove_repeats(none).count() == 0
    assert simhash.simhash_groups(none).count() == 0
    assert packing.pack_sequences(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert decontaminate.find_leaks(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert language.identify_language(none, language.learn_profiles(none.withColumn("lang", F.lit("x")))).count() == 0
    assert model.score_texts_of(none, F.lit(True), tokenizer_file("word_bpe_49k.json")).count() == 0
    assert toxicity.score_toxicity(none, toxicity.learn_toxicity(none.withColumn("toxic", F.lit(1)))).count() == 0
    tokens.write_token_blocks(none, str(tmp_path / "t"), tokenizer_file("byte_bpe_50k.json"), 2)
    assert tokens.read_token_blocks(spark, str(tmp_path / "t")).count() == 0
    assert Path(tmp_path / "t").exists()


def test_network_does_not_depend_on_the_tokens_taken_together(monkeypatch):
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 40, n) for n in (3, 60, 200, 25)]
    tokens, targets, first, real = attention.in_blocks(texts)
    base = rng.dirichlet(np.ones(8), 8)
    found = []
    for size in (7, 10_000):
        monkeypatch.setattr(attention, "CACHED_TOKENS", size)
        network = attention.Attention.new(40, base)
        network.train([(tokens, tokens % 8, first, targets % 8, real)], 0)
        found.append((network.values(), network.log_probabilities(tokens, tokens % 8, first, targets % 8)))
    np.testing.assert_allclose(found[0][0], found[1][0], atol=1e-3)
    np.testing.assert_allclose(found[0][1], found[1][1], atol=1e-3)
