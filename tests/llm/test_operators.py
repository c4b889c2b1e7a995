"""Each operator against a plain version of the same rule, over small made-up rows with odd cases."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from steeped.llm import extraction, language, line_rules, lm_score, mixing, packing, repeats, simhash, vectors, warc
from steeped.llm.attention import AttentionModel
from steeped.llm.components import connected
from steeped.llm.tokens import WordIds, vocabulary_path

DOCUMENT = "doc_id bigint, text string, lang string, source string, row int, length int, n int"


def prose(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, blanks, nulls, one long text, and columns whose names operators use."""
    rng = random.Random(1)
    shared, base = prose(rng, 120), prose(rng, 150)
    near = base.split()
    near[70] = "changed"
    texts = [base, base, " ".join(near), None, "", " \n\t", "é", "Ab, ab. AB! 12 #$", prose(rng, 6000), "the " * 400]
    texts += [prose(rng, 30) + " é" + shared + "ü " + prose(rng, 30) for _ in range(4)]
    texts += [prose(rng, rng.randint(1, 200)) for _ in range(20)]
    rows = [(i, t, "en", [None, "a", "b", "c"][i % 4], 5, 6, 7) for i, t in enumerate(texts)]
    path = f"{spark.sparkContext.getCheckpointDir()}/llm-documents"
    spark.createDataFrame(rows, DOCUMENT).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: (row.text or "").encode() for row in docs.collect()}


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def test_components_follow_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(119, 7), (500, 501), (600, 600)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in [*range(21), *range(100, 120)]} | {500: 500, 501: 500}


def test_fingerprints_and_groups(docs, texts, none):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {}
    for i, text in texts.items():
        words = text.lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert found[i].fingerprint == f"{prints[i]:016x}"
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: r.component_id for i, r in found.items()} == group
    assert simhash.near_duplicates(none).count() == 0


def test_every_pair_within_three_bits_shares_a_key(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(400):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 3)):
            b ^= 1 << bit
        pairs.append(tuple(x - (1 << 64) if x >> 63 else x for x in (a, b)))
    keys = simhash._candidate_keys
    rows = spark.createDataFrame(pairs, "a bigint, b bigint")
    assert rows.where(~F.arrays_overlap(keys(F.col("a")), keys(F.col("b")))).count() == 0


def test_repeated_strings_are_removed_as_by_brute_force(docs, texts, none):
    length = 60
    places = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for row in repeats.without_repeats(docs, length).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if places[text[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, x in zip(text, gone) if not x)
        assert (bytes(row.text), row.n_bytes, row.n_removed) == (kept, len(text), int(gone.sum()))
        assert row.n_spans == int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
    assert repeats.without_repeats(none, length).count() == 0


def test_repeated_runs_of_words_are_removed_as_by_brute_force(docs, texts, none):
    length = 12
    words = {i: text.split() for i, text in texts.items()}
    places = Counter(tuple(w[k : k + length]) for w in words.values() for k in range(len(w) - length + 1))
    assert max(places.values()) > 1
    for row in repeats.without_repeats(docs, length, words=True).collect():
        found = words[row.doc_id]
        gone = np.zeros(len(found), bool)
        for k in range(len(found) - length + 1):
            if places[tuple(found[k : k + length])] > 1:
                gone[k : k + length] = True
        assert bytes(row.text).split() == [w for w, x in zip(found, gone) if not x]
        assert gone.any() or bytes(row.text) == texts[row.doc_id]
        assert row.n_bytes - row.n_removed == len(row.text)
    assert repeats.without_repeats(none, length, words=True).count() == 0


def test_packing_is_whole_and_gapless(docs, texts, none):
    path, capacity = vocabulary_path("word_bpe_49k.json"), 128
    tokenizer, rows = Tokenizer.from_file(path), packing.packed(docs, path, capacity).collect()
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text.decode(), add_special_tokens=False).ids, 0], "<u4")
        want = [(k, len(ids[k : k + capacity]), zlib.crc32(ids[k : k + capacity].tobytes())) for k in range(0, len(ids), capacity)]
        assert sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i) == want
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= capacity
    assert len(sequences) <= 1 + 1.1 * sum(r.length for r in rows) / capacity
    assert packing.packed(none, path).count() == 0


def test_mix_meets_targets(spark, none):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 40)) for i in range(3000)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).collect()
    assert len(found) == 3000 and max(r.copies for r in found) <= 2
    targets = {r.source: r.target for r in found}
    assert math.isclose(sum(targets.values()), 1.5 * sum(size for _, _, size in rows), rel_tol=1e-9)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in found if r.source == source) - target) <= 40
    assert mixing.mix(mixing.word_counts(none)).count() == 0


def test_mix_draws_long_documents_by_their_own_chances(spark):
    # One source takes 150% of its words: all documents once, and about half of them again.
    rows = [(i, "a", 2000 if i % 2 else 100) for i in range(8000)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    pull = {size: size / (size + 500) for size in (100, 2000)}
    mean = (100 * pull[100] + 2000 * pull[2000]) / 2100
    for favour in (0.0, 0.5):
        found = mixing.mix(sizes, favour=favour).collect()
        assert abs(sum(r.taken for r in found) - 1.5 * sum(size for _, _, size in rows)) <= 1000
        for size in pull:
            again = np.mean([r.copies - 1 for r in found if r.size == size])
            assert abs(again - (0.5 + favour * 0.5 * (pull[size] - mean))) < 0.035


def test_line_rules(spark, none):
    rng = random.Random(3)
    notice = prose(rng, 40)
    texts = [f"{prose(rng, 60)}\n{notice}" for _ in range(12)] + [f"{notice}\n{notice}\n{prose(rng, 15)}", None, "a b c " * 30]
    rows = [(i, t, "host") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in line_rules.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert [found[i].kept for i in range(15)] == [True] * 12 + [False] * 3
    assert (found[0].n_words, found[0].n_left, found[12].n_left, found[12].n_dup_lines) == (100, 60, 15, 1)
    assert [found[i].base_failed for i in (12, 13, 14)] == [True, True, True]
    assert found[14].n_repeat_words == 90
    assert line_rules.judge(none).count() == 0
    left = line_rules.without_common_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    lines = {i: [x for x in (t or "").split("\n") if x != notice] for i, t, _ in rows}
    assert {r.doc_id: r.text for r in left} == {i: "\n".join(kept) for i, kept in lines.items()}


def test_lines_of_a_small_share_of_a_large_host_are_allowed(spark):
    rng = random.Random(5)
    line = prose(rng, 40)
    texts = [f"{prose(rng, 30)}\n{line}" for _ in range(15)] + [prose(rng, 60) for _ in range(1600)]
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    assert line_rules.judge(docs).where("doc_id < 15 and kept").count() == 15
    assert line_rules.judge(docs, share=0.0).where("doc_id < 15 and kept").count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(4)
    letters = {"en": "thewandig", "de": "schüeinrt", "fr": "éauxleoir", "es": "ñosciaqué"}
    rows = [(i, prose(rng, 40, letters[lang]), lang) for i, lang in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "en")], "doc_id bigint, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 100"))
    found = language.identify(docs, model).where("doc_id >= 100").collect()
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id >= 900} == {900: "und", 901: "und"}
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.lang == r.lang_pred for r in found if r.doc_id < 900]) > 0.95


@pytest.mark.parametrize("most, learnt", [(15, 30), (50, 40)])
def test_language_pieces_are_bounded_by_the_parameter(monkeypatch, most, learnt):
    seen = []
    monkeypatch.setattr(language, "_fit_pair", lambda x, y: seen.append(len(x)) or np.zeros(x.shape[1], np.float32))
    language.LanguageModel([b"a" * 20 * language.PIECE, b"b" * 20 * language.PIECE], ["en", "de"], most)
    assert seen == [learnt]


def test_archives_round_trip(spark, scratch):
    pages = ["<p>é</p>" * 3000, "x", None, "x", "", "0\r\n\r\nWARC/1.1\r\n\r\n", "<p>é</p>" * 3000]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string").withColumn("url", F.lit(None))
    warc.write_archives(rows, f"{scratch}/archives", segment=1000)
    found = {r.page: r for r in warc.read_archives(spark, f"{scratch}/archives").withColumn("page", warc.page_of(F.col("record_id"))).collect()}
    for i, page in enumerate(pages):
        payload, first = (page or "").encode(), [p or "" for p in pages].index(page or "")
        assert found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].record_type == ("response" if first == i else "revisit")
        assert found[i].payload == (payload if first == i else None)
        assert first == i or found[i].refers_to.startswith(f"<urn:page:{first}:")


def test_vectors_are_linked_as_by_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((6, 16))
    x = np.concatenate([centres[i % 6] + 0.12 * rng.standard_normal((1, 16)) for i in range(300)] + [rng.standard_normal((100, 16))])
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, 0, None), (1001, 0, [0.0] * 16), (1002, 0, [float("nan")] * 16), (1003, None, rows[0][2]), (1004, 0, [1.0, None])]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, label int, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = np.arange(len(x)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    want = linked.sum(axis=1) - 1
    assert sum(found[i].n_links for i in range(len(x))) >= 0.99 * want.sum()
    assert all(found[i].n_links <= want[i] for i in range(len(x)))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(1000, 1005))


@pytest.mark.parametrize("window", [1024, 16])
def test_similar_vectors_are_found_in_a_large_label_that_shares_a_direction(spark, window):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    x = unit(2 * unit(rng.standard_normal(64)) + unit(rng.standard_normal((12000, 64))))
    # Each of the last 1,000 is close to one of the first.
    x[-1000:] = unit(x[:1000] + 0.34 * unit(rng.standard_normal((1000, 64))))
    rows = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, label int, embedding array<double>")
    found = {r.vec_id: r.component_id for r in vectors.near_duplicate_vectors(rows, window=window).collect()}
    pairs = np.flatnonzero(np.einsum("ij,ij->i", x[:1000], x[-1000:]) >= 0.93)
    assert len(pairs) > 900
    assert np.mean([found[i] == found[11000 + i] for i in pairs]) >= (1 if window == 1024 else 0.99)


@pytest.mark.parametrize(("bits", "passes"), [(0, 1), (4, 30)])
def test_labels_of_all_sizes_are_searched_by_buckets(bits, passes):
    rng = np.random.default_rng(14)
    x = rng.standard_normal((400, 16)).astype(np.float32)
    x[200:] = x[:200] + 0.05 * rng.standard_normal((200, 16))
    same = lambda value, kind: pa.array([value] * len(x), kind)
    columns = {
        "row": pa.array(range(len(x)), pa.int64()),
        "label": same(0, pa.int32()),
        "size": same(16, pa.int32()),
        "vector": pa.array([v.tobytes() for v in x], pa.binary()),
        "centre": same([0.0] * 16, pa.list_(pa.float64())),
        "bits": same(bits, pa.int32()),
        "passes": same(passes, pa.int32()),
    }
    buckets = [batch.column("bucket").to_numpy() for batch in vectors._buckets(iter([pa.record_batch(columns)]), 5)]
    assert [len(b) for b in buckets] == [len(x)] * passes
    assert all(len(np.unique(b)) == 1 << bits for b in buckets)
    assert np.any([b[:200] == b[200:] for b in buckets], axis=0).all()


def test_main_text_leaves_out_the_frame(spark):
    rng = random.Random(7)
    rows, want = [], []
    for i in range(120):
        parts = [prose(rng, rng.randint(3, 40)) + " &amp; co." for _ in range(rng.randint(1, 5))]
        body = "".join(f"<p>{p}<br>" for p in parts)
        rows.append((i, "u", f"<nav><li>menu</nav><script>'</p>'</script><div class=ad>{prose(rng, 9)}</div><article>{body}</article><footer>{prose(rng, 9)}"))
        want.append("\n\n".join(parts).replace("&amp;", "&"))
    pages = spark.createDataFrame([*rows, (500, None, None), (501, "u", "")], "page_id bigint, url string, html string")
    labeller = extraction.fit_labeller(pages.where("page_id < 60"))
    found = {r.page_id: r.text for r in extraction.main_text(pages, labeller).collect()}
    assert np.mean([found[i] == want[i] for i in range(60, 120)]) > 0.95
    assert found[500] == found[501] == ""


MALFORMED = {
    "tags without an end": "<a" * 500_000,
    "elements never closed": "<div>x" * 170_000,
    "open quotes": "<a title=\"x" * 90_000 + ">",
    "closed in vain": "<b>" * 150_000 + "<div></b>" * 60_000,
    "comments and scripts": "<!-- <script>" * 80_000,
}


@pytest.mark.parametrize("page", MALFORMED.values(), ids=MALFORMED)
def test_malformed_pages_of_a_megabyte_are_read_in_seconds(page):
    began = time.process_time()
    blocks = extraction.page_blocks(page)
    labels = extraction.BlockLabeller().label([blocks, extraction.page_blocks("<p>short")])
    assert [len(x) for x in labels] == [len(blocks), 1]
    assert time.process_time() - began < 60


def test_a_subword_depends_on_those_far_before_it():
    model = AttentionModel(np.ones(50)).freeze()
    ids = np.random.default_rng(10).integers(0, 50, 64).astype(np.int32)
    changed = ids.copy()
    changed[20] = (ids[20] + 1) % 50
    last = lambda x: np.subtract(*(model.score(x[:n], np.full(n, 0.01, np.float32), np.array([n]))[0] for n in (64, 63)))
    assert abs(last(ids) - last(changed)) > 1e-5


def test_every_training_text_teaches_the_language_model(spark):
    path = vocabulary_path("word_bpe_49k.json")
    ids = WordIds(path)
    size = ids.tokenizer.get_vocab_size()
    rng = random.Random(12)
    texts = [prose(rng, rng.randint(0, 80)) for _ in range(50)]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)] + [(50, None)], "row bigint, text binary").repartition(4)
    rare = spark.createDataFrame([], "row bigint, starts array<struct<prefix binary, n bigint, ends bigint>>")
    end = (size - 1).to_bytes(4, "little")
    model = AttentionModel(np.ones(size))
    before = model.weights["query"].copy()
    model.take(lm_score.lessons(rows, rare, model, lambda: lm_score.Continuations(path, {end: (51, 51)}, 1000), end))
    read = np.concatenate([np.frombuffer(ids.of_text(t.lower().encode()) + end, np.uint32) for t in [*texts, ""]])
    # Each subword is shared out among the distributions.
    assert model.counts.sum(axis=1) == pytest.approx(np.bincount(read, minlength=size), abs=1e-3)
    assert np.abs(model.weights["query"] - before).max() > 0


def test_rare_words_get_their_chances(spark):
    path, word = vocabulary_path("word_bpe_49k.json"), b"zyxwvq"
    prefixes = lm_score.prefix_counts(spark.createDataFrame([(word, 2)], "word binary, n bigint"), path)
    texts = spark.createDataFrame([(0, word)], "row bigint, text binary")
    rare = lm_score.rare_starts(texts, prefixes, spark.sparkContext.broadcast({}), path).toArrow()["starts"].combine_chunks()
    _, chances, _ = lm_score.Continuations(path, {}, 1000).sequences([[word]], b"", rare)
    assert chances.tolist() == pytest.approx([0.002] + [1] * (len(chances) - 1))


def test_rare_and_frequent_words_score_alike(docs, monkeypatch):
    """Where a word's counts come from, a task's table or a join, makes no difference to its text."""
    marked = docs.withColumn("held_out", language.held_out(F.col("doc_id"), 7, 2))
    monkeypatch.setattr(lm_score, "lessons", lambda *_: {})
    found = []
    for frequent in (1, 1000, 1 << 40):
        monkeypatch.setattr(lm_score, "FREQUENT", frequent)
        rows = lm_score.score_texts(marked, vocabulary_path("word_bpe_49k.json")).collect()
        found.append([x for r in sorted(rows, key=lambda r: r.doc_id) for x in (r.n_known, r.base_score, r.score)])
    assert found[0] == pytest.approx(found[2], rel=1e-6)
    assert found[1] == pytest.approx(found[2], rel=1e-6)


def test_texts_are_sent_once_to_be_scored(docs, monkeypatch):
    written = []
    store = lm_score.materialize
    monkeypatch.setattr(lm_score, "materialize", lambda df, *label, **options: written.append(df.columns) or store(df, *label, **options))
    marked = docs.withColumn("held_out", language.held_out(F.col("doc_id"), 7, 2))
    scored = lm_score.score_texts(marked, vocabulary_path("word_bpe_49k.json"))
    assert sum("text" in columns for columns in written) == 1
    assert "starts" in next(columns for columns in written if "text" in columns)
    assert scored.count() == docs.count()


def test_scores_follow_word_counts_and_prefer_known_prose(docs, texts):
    marked = docs.withColumn("held_out", language.held_out(F.col("doc_id"), 7, 2))
    rows = lm_score.score_texts(marked, vocabulary_path("word_bpe_49k.json")).collect()
    words = {i: text.lower().split() for i, text in texts.items()}
    training = [i for i in words if zlib.crc32(str(i).encode()) % 7 != 2]
    counts = Counter(w for i in training for w in words[i])
    total = counts.total() + len(training)
    base = lambda n: math.log10((n + 1) / (total + len(counts) + 2))
    for r in rows:
        assert (r.n_tokens, r.train_tokens) == (len(words[r.doc_id]) + 1, total)
        assert r.n_known == sum(w in counts for w in words[r.doc_id]) + 1
        assert math.isclose(r.base_score, sum(base(counts[w]) for w in words[r.doc_id]) + base(len(training)), rel_tol=1e-9)
        assert -400 * r.n_tokens < r.score < 0
