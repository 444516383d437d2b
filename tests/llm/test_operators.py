"""Corpus operators on small made-up rows, against brute force, round trips and expected results."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F

from starhouse.llm import (bpe, embedding_links, language_id, language_model, merkle, mixing, secret_scan, simhash,
                           substring_dedup, toxicity)

# Every column clashes with a result of some operator.
SCHEMA = "doc_id long, text string, lang string, source string, score string, size string, key string, taken string"
_random = random.Random(5)
LONG = " ".join(_random.choice(["river", "stone", "lamp", "cloud", "paper", "green"]) + str(i % 97) for i in range(20_000))
ODD = [(1, "The cat sat on the mat, and the dog sat by the door of the old house.\nIt rained.", "en", "a"),
       (2, "The cat sat on the mat, and the dog sat by the door of the old house.\nIt rained.", "en", "a"),
       (2, "The cat sat on the mat, and the dog sat by the door of the old house.\nIt rained.", "en", "a"),
       (2, "another text under the same id", None, None), (3, None, "fr", "b"), (4, "", "fr", None), (5, " \n\t ", "de", "b"),
       (6, LONG, "en", "a"), (7, "日本語 ſharp É 12345", "ja", "c"), (None, "a row without an id", "en", "c"), (8, "x", None, "c")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, "s", "z", "k", "t") for row in ODD], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mixture_meets_targets_and_limits(spark, odd, empty):
    assert mixing.mix(empty).count() == 0
    rows = mixing.mix(odd).collect()
    assert len(rows) == len(ODD)
    sizes = Counter()
    for row in rows:
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")) and row["taken"] <= 3 * row["size"]
        sizes[row["source"]] += row["size"]
    # Shares are found as described: give by weight, and give again what is above a limit.
    names = sorted((s for s in sizes if s), key=str) + [None]
    weight = {name: 1 + i % 3 for i, name in enumerate(names)}
    targets, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        level = left / sum(weight[n] for n in open_)
        full = {n for n in open_ if level * weight[n] > 3 * sizes[n]}
        for name in full or open_:
            targets[name] = 3.0 * sizes[name] if full else level * weight[name]
        left -= sum(targets[n] for n in full)
        open_ = open_ - full if full else set()
    taken = Counter()
    for row in rows:
        assert row["target"] == pytest.approx(targets[row["source"]])
        taken[row["source"]] += row["taken"]
    assert all(abs(taken[name] - targets[name]) <= 0.5 for name in names)


def test_byte_pairs_match_the_reference_coder_and_come_back():
    ranks = bpe.read_ranks(bpe.vocabulary_path())
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [row[1] or "" for row in ODD] + ["a" * 3000, "don't  stop \n\n now<|endoftext|>", " " * 500 + "z", "aé" * 90]
    coder = bpe.BytePairCoder(ranks)
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_simhash_components_match_all_pairs(spark, odd, empty):
    assert simhash.near_duplicates(empty).count() == 0
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    blank = {row["component_id"] for row in rows if row["fingerprint"] == 0}
    assert blank == {3} and all(row["component_id"] == 1 for row in rows if row["doc_id"] == 1)
    base = [_random.getrandbits(64) for _ in range(30)]
    values = {b ^ sum(1 << bit for bit in _random.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 5)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), tree_size=8).collect()
    assert _groups(signed, [(r["a"], r["b"]) for r in links]) == _groups(signed, [
        (a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3])


def _groups(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_secrets_match_the_rules_own_expressions():
    # Made-up pieces of credentials, put together at random.
    parts = ["password", "Token", "api_key", "=", ":", " ", '"', "abc", "é", "\n", "AKIA", "0123456789ABCDEF", "deadbeef01", "."]
    texts = ["".join(_random.choices(parts, k=_random.randrange(40))) for _ in range(2000)] + [row[1] or "" for row in ODD]
    found = secret_scan.SecretScanner().spans(texts)
    for text, spans in zip(texts, found):
        for rule in secret_scan.RULES:
            pattern = re.compile(rule.pattern, re.IGNORECASE * rule.ignore_case | re.ASCII)
            expected = [(rule.kind, m.start(), m.end()) for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least]
            assert [span for span in spans if span[0] == rule.kind] == expected


def test_private_keys_are_redacted_with_their_bodies(spark):
    # Made-up keys: random letters between the lines that mark a key.
    lines = ["".join(_random.choices("ABCDEFGHabcdefgh0123456789+/", k=n)) for n in (64, 64, 64, 18)]
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "\n".join(lines) + "=="
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    keys = [f"{begin}\n{body}\n{end}", f"{begin}\r\n{fields}{body}\r\n{end}", f"{begin}\n{body}", f"{begin}\n{fields}{body}",
            f"{begin}\n{body}\n{end}".replace("\n", "\\n"), f"{begin}\n{body}\n{end}".replace("\n", " "), begin]
    texts = [f"é before {key}\nafter it, more." for key in keys] + [f"{keys[2]}\n{keys[0]}\nand so on."]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string").orderBy("i")
    got = [row[0] for row in frame.select(secret_scan.redact(F.col("text"))).collect()]
    assert got == ["é before [REDACTED]\nafter it, more."] * len(keys) + ["[REDACTED]\n[REDACTED]\nand so on."]


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 32))
    rows = [(i, (centres[i % 20] + rng.standard_normal(32) * 0.25 * (i % 3)).tolist(), i % 2) for i in range(200)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 32, 0), (303, [None] + [1.0] * 31, 0),
             (304, [float("nan")] * 32, 0), (305, rows[0][1], None), (306, [1.0], 0), (307, [], 0)]
    got = {r["vec_id"]: r for r in embedding_links.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block_rows=16).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:201]]
    links = [(a, b) for a, x, k in good for b, y, m in good if a < b and k == m and x @ y >= 0.93]
    groups, counts = _groups([row[0] for row in rows], links), Counter(i for link in links for i in link)
    assert links and {i: (r["n_links"], r["component_id"]) for i, r in got.items()} == {
        i: (counts[i], groups[i]) for i, _, _ in rows}


def test_merkle_roots_tell_texts_apart_and_locate_edits(spark, odd, empty):
    assert merkle.with_next_text(empty).count() == 0
    rows = merkle.with_next_text(odd.where("doc_id <> 2")).orderBy("doc_id").collect()
    assert [r["next_text"] for r in rows] == [r["text"] for r in rows[1:] + rows[:1]]
    texts = ["a\nb\n\nc\nd", "a\nb\n\nc\nX", "a\nb\n\nc\nd", "a\nb\nc\nd", "", None]
    frame = spark.createDataFrame([(i, t, texts[0]) for i, t in enumerate(texts)], "i int, text string, first string")
    tree = merkle.nodes(F.col("text"))
    out = frame.select(merkle.root(tree), merkle.changed_paragraphs(tree, merkle.nodes(F.col("first")))).collect()
    roots = [row[0] for row in out]
    assert roots[0] == roots[2] and roots[4] == roots[5] and len(set(roots)) == 4
    assert out[0][1] == [] and [tuple(place) for place in out[1][1]] == [(1, 1)]


def test_repeated_passages_match_brute_force(spark, odd, empty):
    assert substring_dedup.remove_repeats(empty).count() == 0
    alphabet = [bytes(_random.choices(b"abcd ", k=n)).decode() for n in (30, 60, 90, 120, 45)]
    texts = [(i, "".join(_random.choices(alphabet, k=_random.randrange(6)))) for i in range(60)] + [(60, "e" * 300), (61, "e" * 120)]
    rows = substring_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"), shard_bytes=2000).collect()
    seen = {}
    for i, text in texts:
        for at in range(len(text) - 49):
            seen.setdefault(text[at:at + 50], i)
    got = {row["doc_id"]: bytes(row["kept"]).decode() for row in rows}
    for i, text in texts:
        gone = {at + k for at in range(len(text) - 49) if seen[text[at:at + 50]] < i for k in range(50)}
        assert got[i] == "".join(c for at, c in enumerate(text) if at not in gone)
    whole = substring_dedup.remove_repeats(odd).collect()
    assert len(whole) == len(ODD) and all(r["n_removed"] == 0 for r in whole if r["doc_id"] in (None, 1, 3, 6))


def test_only_text_that_documents_share_travels(spark):
    rng = random.Random(9)
    alone = ["".join(rng.choices("abcdefgh", k=4000)) + chr(ord("A") + i) for i in range(20)]
    common = "".join(rng.choices("abcdefgh", k=200))
    texts = pd.DataFrame({"doc_id": range(20), "text": [(text + common).encode() for text in alone], "bucket": range(20)})
    marks = pd.concat([substring_dedup._announce(texts[i:i + 1], 50, 3) for i in range(20)])
    met = pd.concat([substring_dedup._met(own) for _, own in marks.groupby("counter")])
    sent = pd.concat([substring_dedup._send(texts[i:i + 1], met[met["bucket"] == i], 50, 3, 1) for i in range(20)])
    assert len(sent) == 20 and all(len(substring_dedup._unpack(packed)[-1]) < 1500 for packed in sent["packed"])
    docs = spark.createDataFrame([(i, text + common) for i, text in enumerate(alone)], "doc_id long, text string")
    rows = substring_dedup.remove_repeats(docs, shard_bytes=10_000, bucket_bytes=10_000).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in rows} == {i: text + common * (i == 0) for i, text in enumerate(alone)}


def test_blind_trie_gives_equal_strings_one_class():
    strings = [bytes(_random.choices(b"ab", k=12)) for _ in range(500)]
    trie = substring_dedup.BlindTrie()
    classes = [trie.add(string) for string in strings]
    assert len(set(zip(strings, classes))) == len(set(strings)) == len(set(classes))


def test_base_score_and_a_trie_that_sums_to_one(spark, odd, empty):
    assert language_model.score(empty, F.lit(True)).count() == 0
    train = F.coalesce(F.col("doc_id") != 7, F.lit(True))
    rows = language_model.score(odd, train).collect()
    own = {i: language_model.split_words(row[1] or "") + [b"\n"] for i, row in enumerate(ODD)}
    counts = Counter(word for i, ws in own.items() if ODD[i][0] != 7 for word in ws)
    total = sum(counts.values())
    expected = sorted(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws) for ws in own.values())
    assert sorted(row["base_score"] for row in rows) == pytest.approx(expected)
    table = language_model.count_sequences(odd).toArrow()
    counted = table["sequence"].to_numpy(), table["c"].to_numpy()
    matcher = language_model.PartialMatcher(language_model.learn_trie(*counted, counted))
    for context in (b"\n\n\n\n\n", b"the c", b"zzzzz", b"ver1 ", b"\xff\xff\xffon"):
        codes = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert (10 ** matcher.costs(codes)).sum() == pytest.approx(1, abs=1e-6)


@pytest.mark.parametrize("least_share", [0.0, 0.001, 1.0])
def test_rare_sequences_count_like_common_ones(spark, odd, monkeypatch, least_share):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 20_000)
    train = F.coalesce(F.col("doc_id") != 7, F.lit(True))
    table = language_model.count_sequences(odd.where(train)).toArrow()
    counted = table["sequence"].to_numpy(), table["c"].to_numpy()
    whole = language_model.PartialMatcher(language_model.learn_trie(*counted, counted))
    expected = whole.scores([b" ".join(language_model.split_words(row[1] or "")) for row in ODD])
    rows = language_model.score(odd, train, least_share=least_share).collect()
    assert sorted(row["score"] for row in rows) == pytest.approx(sorted(expected))


def test_large_documents_are_scored_some_at_a_time(spark, monkeypatch):
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choices(["river", "stone", "lamp", "É"], k=2000))) for i in range(40)]
    docs = spark.createDataFrame(texts + [(40, None), (41, "")], "doc_id long, text string").coalesce(1)
    expected = {row["doc_id"]: row for row in language_model.score(docs, F.lit(True)).collect()}
    monkeypatch.setattr(language_model, "READ_BYTES", 20_000)
    monkeypatch.setattr(language_model, "PACKED_ROWS", 3)
    for least_share in (1.0, 2.0 ** -20):
        rows = language_model.score(docs, F.lit(True), least_share=least_share).collect()
        assert len(rows) == 42
        for row in rows:
            assert row["n_tokens"] == expected[row["doc_id"]]["n_tokens"]
            assert math.isclose(row["score"], expected[row["doc_id"]]["score"], rel_tol=1e-9)


@pytest.mark.parametrize("shards", [1, 5, 50])
def test_packs_for_shards_grow_with_the_texts_only(monkeypatch, shards):
    monkeypatch.setattr(language_model, "PACKED_ROWS", 100)
    asked = np.random.default_rng(5).integers(0, 1 << 48, (2000, 10))
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array([own.tobytes() for own in asked])], names=["_row", "asked"])
    packs = pa.Table.from_batches(language_model._by_shard(shards)([batch.slice(0, 700), batch.slice(700)]))
    assert packs.num_rows <= asked.size / 100 + shards
    held = [np.frombuffer(zstandard.decompress(own), np.int64).reshape(2, -1) for own in packs["packed"].to_pylist()]
    assert all((language_model._shard(codes, shards) == shard).all() for shard, (_, codes) in zip(packs["shard"].to_pylist(), held))
    rows, codes = np.concatenate(held, axis=1)
    assert sorted(zip(rows, codes)) == sorted(zip(np.repeat(range(2000), 10), asked.ravel()))


def test_language_by_dictionary(spark, odd, empty):
    assert language_id.learn_dictionaries(empty) == {}
    vocabulary = {"aa": ["lorka", "minto", "sabbe", "turil"], "bb": ["xeqqu", "zyvva", "wokky", "juxxo"]}
    rows = [(i, " ".join(_random.choice(vocabulary[lang]) + _random.choice(vocabulary[lang]) for _ in range(30)), lang)
            for i in range(40) for lang in vocabulary]
    docs = spark.createDataFrame(rows + [(99, None, None), (100, "123 !?", None), (101, "", "aa")], "doc_id long, text string, lang string")
    learned = language_id.learn_dictionaries(docs.where("doc_id < 20"))
    out = docs.select("doc_id", "lang", language_id.identify(spark, learned, F.col("text")).alias("r")).collect()
    assert all(r["r"]["lang_pred"] == r["lang"] and r["r"]["accepted"] for r in out if 20 <= r["doc_id"] < 99)
    assert all(r["r"]["lang_pred"] == "und" and not r["r"]["accepted"] for r in out if r["doc_id"] >= 99)


def test_disguised_insults_are_read_and_scored(spark, odd, empty):
    # Made-up documents; "blorgface" is the insult.
    words = ["garden", "window", "silver", "morning", "thunder", "bottle", "candle", "orange", "pepper"]
    def made(i, insult):
        body = [_random.choice(words) + _random.choice(words) for _ in range(20)]
        return i, " ".join(body[:10] + ["blorgface"] * insult + body[10:])
    docs = spark.createDataFrame([made(i, i % 4 == 0) for i in range(160)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    letters = toxicity.learn_letters(docs)
    terms = toxicity.learn_terms(docs, labels, letters)
    tries = ["you bl0rgf4ce", "b l o r g f a c e", "blorgfaaaace!!", "that is a b l o r g f a c e you see", "b  l  o  r  g  f  a  c  e",
             "silver bloorgface", "blorgface$$$", "a silver garden", "a b c silver", "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(tries)], "i int, text string")
    scores = [r[0] for r in frame.orderBy("i").select(toxicity.toxicity(spark, letters, terms, F.col("text"))).collect()]
    assert min(scores[:7]) >= 0.7 and max(scores[7:]) < 0.7
    assert toxicity.learn_terms(empty, labels.limit(0), letters) == {"": 0.0}
    assert list(toxicity.learn_terms(docs, labels.where("toxic = 0"), letters)) == [""]
    assert odd.select(toxicity.toxicity(spark, letters, terms, F.col("text")).alias("s")).where("s >= 0.7").count() == 0


@pytest.mark.parametrize("lang", ["en", "de", "fr", "es"])
def test_most_held_out_toxic_documents_are_caught_in_each_language(held_out_toxicity, lang):
    caught = [row["predicted"] for row in held_out_toxicity if row["toxic"] == 1 and row["lang"] == lang]
    assert sum(caught) >= 0.8 * len(caught)


def test_clean_held_out_documents_are_left_alone(held_out_toxicity):
    flagged = [row["predicted"] for row in held_out_toxicity if row["toxic"] == 0]
    assert sum(flagged) <= 0.01 * len(flagged)


@pytest.fixture(scope="module")
def held_out_toxicity(spark, data_dir):
    found = toxicity.document_toxicity(spark, f"{data_dir}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic")
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "lang")
    return found.join(labels, "doc_id").join(docs, "doc_id").collect()


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in ODD],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == list(corpus_pipeline.COLUMNS)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert all(row["n_tokens"] * 4 == len(row["ids"]) for row in tokens)


def test_pipeline_keeps_the_first_row_of_each_group_of_copies(spark):
    import corpus_pipeline

    rows = [(i, t) for i, t, _, _ in ODD] + [(None, ODD[0][1]), (None, "copies that all lack an id"), (None, "copies that all lack an id"),
                                             (8, "a second text under the id eight"), (9, "a second text under the id eight")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = Counter((row["doc_id"], row["text"]) for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert kept == Counter([(1, ODD[0][1]), (2, "another text under the same id"), (3, None), (6, LONG), (7, ODD[8][1]),
                            (None, "a row without an id"), (8, "x"), (None, "copies that all lack an id"),
                            (8, "a second text under the id eight")])


def test_token_table_equals_the_reference_tokenizer(spark, data_dir):
    """Every document's ids and decoded bytes, by their digests."""
    ranks = bpe.read_ranks(bpe.vocabulary_path())
    reference = tiktoken.Encoding("reference", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    root = f"{data_dir}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = bpe.document_tokens(spark, root).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = reference.encode_ordinary(texts[row["doc_id"]])
        packed = np.array(ids, "<u4").tobytes()
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids), sha256(packed).hexdigest(), sha256(texts[row["doc_id"]].encode()).hexdigest())


def test_number_signs_are_no_letters(spark):
    texts = spark.createDataFrame([("½ ② Ⅷ",), ("²",), ("12_3",), (None,)], "text string")
    found = language_id.identify(spark, {"en": b"the river and the stone", "de": b"der Fluss und der Stein"}, F.col("text"))
    assert [r[0]["lang_pred"] for r in texts.select(found).collect()] == ["und"] * 4
