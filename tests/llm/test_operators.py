"""The training-data operators against brute force, round trips and held-out labels.

All texts and labels are made up for the tests.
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

from wordtide.llm import (graph, language_model, mixture, near_duplicates, records, repeated_spans,
                          repetition, token_counts, toxicity, trie_bpe, vector_search)

DOCS = "doc_id long, text string, lang string, source string, row_key string, node int"
WORD = re.compile("[^\x20\x09-\x0D]+")


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Odd and ordinary texts: nulls, repeats, a long text, shared passages, clashing columns."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdefghij éßñ"[:13]) for _ in range(pick.randint(1, 9))) or "x"
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base = text(60), text(80).split(" ")
    near = [" ".join(w if pick.random() > 0.01 else word() for w in base) for _ in range(8)]
    texts = [None, "", " ", "a", "A b", "a B", text(5000), passage, text(30) + " " + passage + text(9),
             "\n".join([text(12)] * 3), "x <|endoftext|> y", "İ ΑΣ  é\t中文 😀", *near, *near[:2],
             *(text(40) + ".\n" + text(20) for _ in range(20))]
    return [(i if i else None, t, "ab"[i % 2], ("s1", "s2", "s2", None)[i % 4], "k", 1)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_records_hold_every_id_in_order(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer
    path = tokenizer_path("byte_bpe_50k.json")
    records.write_sequences(docs, str(tmp_path / "out"), path)
    library, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in records.read_sequences(spark, str(tmp_path / "out")).collect()}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        got = found[doc_id]
        assert (got.start, np.frombuffer(got.ids, "<u4").tolist()) == (start, ids)
        with open(tmp_path / "out" / "data" / got.file, "rb") as file:        # seek as a loader does
            file.seek(got.offset)
            assert records.read_frame(file.read(got.size), 0)[0] == doc_id
        start += len(ids)
    orders = [[r.doc_id for r in records.shuffled_index(spark, str(tmp_path / "out"), s).collect()]
              for s in (1, 1, 2)]
    assert orders[0] == orders[1] != orders[2]


def test_a_word_is_encoded_once_whatever_marks_follow(monkeypatch):
    codec = records.TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    text = "stone stone, stone!! café*** café$$$ stone.\nstone\nstone%%% <|endoftext|> don't stone?-"
    expected = codec._library.encode(text, add_special_tokens=False).ids
    words, whole = [], []
    tokenize, encode_whole = codec._tokenize, codec._encode_whole
    monkeypatch.setattr(codec, "_tokenize", lambda w: words.append(w) or tokenize(w))
    monkeypatch.setattr(codec, "_encode_whole", lambda t: whole.append(t) or encode_whole(t))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode([text, "", text])] == [
        expected, [], expected]
    assert sum(w.endswith("stone") for w in words) == 2          # behind a space and behind a line break
    assert sorted(whole) == ["", " <|endoftext|>", " don't"]


def test_damaged_record_is_noticed():
    data = bytearray(records.frame(7, np.arange(5, dtype=np.uint32), 2))
    assert records.read_frame(bytes(data), 0)[1].tolist() == [0, 1, 2, 3, 4]
    data[20] ^= 1
    with pytest.raises(ValueError):
        records.read_frame(bytes(data), 0)


@pytest.mark.parametrize(("star_rounds", "block_nodes"), [(3, 1000), (0, 3)])
def test_near_duplicates_match_all_pairs(docs, rows, monkeypatch, star_rounds, block_nodes):
    monkeypatch.setattr(near_duplicates, "STAR_ROUNDS", star_rounds)
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block_nodes)   # several parts a bucket
    sets = {}
    for doc_id, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets if i}
    for a in sorted(root):                       # label spreading until nothing changes
        for _ in root:
            changed = False
            for b in root:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    low, high = sorted((root[a], root[b]))
                    root = {i: low if r == high else r for i, r in root.items()}
                    changed = True
            if not changed:
                break
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        want = root.get(r.doc_id)
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want, want == r.doc_id)


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (7, 7)], "a long, b long")
    assert dict(graph.components(links).collect()) == {**{i: 1 for i in range(2, 41)}, 51: 50}


def test_token_counts_equal_the_library(docs, rows):
    path = tokenizer_path("piece_bpe_32k.model")
    got = {r.doc_id: r for r in token_counts.token_counts(docs, path, max_tokens=50).collect()}
    for doc_id, text, *_ in rows:
        n = token_counts.encode_length(path, text or "")
        assert (got[doc_id].n_bytes, got[doc_id].n_tokens, got[doc_id].over_limit) == (
            len((text or "").encode()), n, n > 50)


def test_mixture_meets_targets_and_repeats(spark, docs):
    many = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 > 0, "small").alias("source"))
    first, again = (mixture.mixture(many).collect() for _ in range(2))
    assert sorted(first) == sorted(again)
    for target in {r.target for r in first}:
        own = [r for r in first if r.target == target]
        assert abs(sum(r.size * r.copies for r in own) - target) <= 50
        assert target <= 3 * own[0].source_size and all(0 <= r.copies <= 3 for r in own)
    assert mixture.mixture(docs).count() == docs.count()


def test_full_sources_pass_their_share_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 90), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixture.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 170 * 2 / 3, None: 170 / 3})


def check_repeats_removed(docs, texts):
    texts = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(t[j:j + 200] for _, t in texts for j in range(len(t) - 199))
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(docs).collect()}
    assert any(r.n_removed for r in got.values())
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for j in range(len(text) - 199):
            if seen[text[j:j + 200]] > 1:
                gone[j:j + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(text, gone) if not g)
        assert (got[doc_id].n_removed, bytes(got[doc_id].kept)) == (sum(gone), kept)


def test_repeated_spans_match_brute_force(docs, rows):
    check_repeats_removed(docs, [row[:2] for row in rows])


def test_only_characters_cut_in_two_are_dropped(spark):
    pick = random.Random(6)
    passage = "".join(pick.choices("abcdefgh ", k=250))
    # Made-up damaged text.  "é" and "è" begin with the same byte, "é" and "ũ" end with the same one.
    texts = ["a\ufffdb", f"x\ufffdy\u0169{passage}\u00e9 one", f"z\u00e9{passage}\u00e8 two", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_spans.without_repeats(docs).collect()}
    assert got == {0: "a\ufffdb", 1: "x\ufffdy one", 2: "z two", 3: None}


def test_no_task_holds_all_that_surrounds_a_common_footer(spark, monkeypatch):
    buckets = repeated_spans._buckets

    def small_buckets(length):
        def checked(batches):
            for batch in batches:
                sizes = np.unique(batch.column(0).to_numpy(), return_counts=True)[1]
                assert sizes.max(initial=0) <= 1000
                yield batch
        work = buckets(length)
        return lambda batches: work(checked(batches))

    monkeypatch.setattr(repeated_spans, "_buckets", small_buckets)
    pick = random.Random(3)
    text = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    footer = text(230)
    texts = [(i, text(150) + footer + text(150)) for i in range(1500)]
    check_repeats_removed(spark.createDataFrame(texts, "doc_id long, text string"), texts)


def test_common_footers_are_not_taken_apart_into_single_strings(spark, monkeypatch):
    made, plain = [], type(spark.range(1)).mapInArrow

    def counted(frame, work, schema, *more):
        rows = spark.sparkContext.accumulator(0)
        made.append(rows)

        def run(batches):
            for batch in work(batches):
                rows.add(batch.num_rows)
                yield batch
        return plain(frame, run, schema, *more)

    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", counted)
    pick = random.Random(4)
    text = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    footer, endings = text(230), [text(90) for _ in range(40)]
    texts = [(i, text(150) + footer[:230 - i % 7] + pick.choice(endings) + text(60)) for i in range(1500)]
    check_repeats_removed(spark.createDataFrame(texts, "doc_id long, text string"), texts)
    assert 0 < max(rows.value for rows in made) <= 40 * len(texts)


def test_nearest_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(0)
    points = random_.normal(size=(400, 8)).round(1)
    points[50:90] = points[0]                    # many copies: ties go to smaller ids
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd,
                                  "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=5, share=1.0).collect()
    assert len(got) == 100
    for q in range(0, 400, 20):
        score = (points * points[q]).sum(1)
        want = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_repetition_counts(docs, rows):
    got = {r.doc_id: r for r in repetition.repetition(docs).collect()}
    for doc_id, text, *_ in rows:
        w = WORD.findall(text or "")
        grams = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        inside = {i + k for i in range(len(w) - 4) if grams[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(inside), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w))
        share = lambda chars: chars / max(1, sum(map(len, w)))
        worst = {n: share(sum(len(w[i]) for i in repeated_words(w, n))) for n in repetition.NGRAM_LIMITS}
        copied = share(sum(len("".join(WORD.findall(x))) for x in lines if lines.count(x) > 1))
        assert (r.ngram_char_share, r.line_char_share) == pytest.approx((max(worst.values()), copied))
        assert r.kept == (not r.base_failed and copied <= repetition.LINE_LIMIT
                          and all(worst[n] <= limit for n, limit in repetition.NGRAM_LIMITS.items()))


def repeated_words(w, n):
    """Places of the words inside n-grams that occur twice or more."""
    grams = Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    return {i + k for i in range(len(w) - n + 1) if grams[tuple(w[i:i + n])] > 1 for k in range(n)}


def test_repetition_limits_add_to_the_base_rule(spark):
    """A phrase of four words, said again and again with other words between, repeats no five words."""
    phrase = " ".join(f"extraordinarily long winded phrases {i}" for i in range(20))
    table = spark.createDataFrame([(1, phrase), (2, " ".join(map(str, range(90))))], "doc_id long, text string")
    got = {r.doc_id: r for r in repetition.repetition(table).collect()}
    assert [(got[i].base_failed, got[i].kept) for i in (1, 2)] == [(False, False), (False, True)]


def test_bpe_equals_the_library(docs, rows):
    from tokenizers import Tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in trie_bpe.bpe_round_trip(docs, path).collect()}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids
        assert got[doc_id].decoded == library.decode(ids, skip_special_tokens=False)


def test_bpe_looks_only_for_the_tokens_it_needs(monkeypatch):
    from tokenizers import Tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    asked, find = [], trie_bpe.TrieEncoder._last_token
    monkeypatch.setattr(trie_bpe.TrieEncoder, "_last_token",
                        lambda self, text, stop, *more: asked.append(stop) or find(self, text, stop, *more))
    pick = random.Random(8)
    parts = ["ther", "ing", "schen", "ción", "eau", "tion", "and", "lich"]
    words = ["".join(pick.choices(parts, k=pick.randint(1, 4))) + pick.choice(["", ".", "&&&", "?!", "'s"])
             for _ in range(3000)] + ["eau" * 200]
    ids = trie_bpe.ChunkTokenizer(path).encode([" ".join(words)])[0]
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(path).encode(
        " ".join(words), add_special_tokens=False).ids
    nodes = {w.rstrip(".&?!")[:i] for w in words for i in range(1, len(w) + 1)}
    assert len(asked) < 0.7 * len(nodes)


def test_toxicity_on_held_out_labels(spark):
    pick = random.Random(1)
    clean = lambda: " ".join(pick.choice(["bread", "river", "stone", "green", "walks"]) for _ in range(30))
    data = [(i, clean() + (" idiot you" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(1, 400)]
    table = spark.createDataFrame(data + [(None, None, None)], "doc_id long, text string, toxic int")
    got = toxicity.toxicity(table.drop("toxic"), table.drop("text")).collect()
    held = [r for r in got if r.held_out and r.doc_id]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got if r.doc_id)
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.95


def test_ngram_tables_stay_off_the_driver(spark, monkeypatch):
    table = spark.createDataFrame([(1, "calm grey sea " * 9, "en")], "doc_id long, text string, lang string")
    model, sizes = language_model.probabilities(table)
    for way in ("toPandas", "toArrow", "collect", "toLocalIterator"):
        monkeypatch.setattr(type(table), way, lambda *_, **__: pytest.fail("rows sent to the driver"))
    scored = language_model.perplexities(table, model, sizes)
    monkeypatch.undo()
    assert scored.count() == 1


def test_perplexity_takes_each_ngram_for_itself(spark):
    pick = random.Random(4)
    text = lambda letters: "".join(pick.choices(letters, k=300))
    seen = spark.createDataFrame([(text("abcdefgh"),) for _ in range(20)], "text string")
    model, sizes = language_model.probabilities(seen)
    value = {(r.part, r.n, r.gram): r.value for r in model.collect()}
    texts = [text("abcdefghijklmnop") for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r.perplexity for r in language_model.perplexities(docs, model, sizes).collect()}
    for i, t in enumerate(texts):
        bits, data = 0, bytes(4) + t.encode()
        for end in range(5, len(data) + 1):
            weight, chance = 1, 1 / 256
            for n in range(5, 0, -1):
                gram = int.from_bytes(data[end - n:end], "big")
                if ("p", n, gram) in value:
                    chance = value["p", n, gram]
                    break
                weight *= value.get(("g", n, gram >> 8), 1)
            bits -= np.log2(weight * chance)
        assert got[i] == pytest.approx(2 ** (bits / len(t)), rel=1e-4)


@pytest.mark.parametrize("grams", [16_000_000, 375])
def test_language_model_rejects_unlike_texts(spark, monkeypatch, grams):
    monkeypatch.setattr(language_model, "TABLE_GRAMS", grams)       # one shard, or several
    pick = random.Random(2)
    good = lambda: " ".join(pick.choice(["the", "sea", "was", "calm", "and", "grey"]) for _ in range(40))
    data = [(i, good() if i % 10 else "%".join(good().upper()), "en") for i in range(1, 300)]
    table = spark.createDataFrame([*data, data[0], (None, None, None)],
                                  "doc_id long, text string, lang string")
    got = language_model.quality(table, table.where("doc_id % 10 > 4")).collect()
    assert len(got) == len(data) + 2
    assert {r.doc_id for r in got if not r.kept} == {None, *range(10, 300, 10)}


def test_language_model_judges_short_texts(spark):
    """Made-up texts of one to three words: only clear evidence rejects one."""
    pick = random.Random(2)
    good = lambda n: " ".join(pick.choice(["the", "sea", "was", "calm", "and", "grey"]) for _ in range(n))
    data = [(i, good(1 + i % 40), "en") for i in range(300)]
    odd = [(300, "the sae", "en"), (301, "%Q#Z@~^|{}XJ%Q#Z@~^|{}XJ", "en")]
    table = spark.createDataFrame(data + odd, "doc_id long, text string, lang string")
    got = language_model.quality(table, table.where("doc_id < 200")).collect()
    assert {r.doc_id for r in got if not r.kept} == {301}


def test_empty_tables(spark, nothing, tmp_path):
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert repeated_spans.remove_repeats(nothing).count() == 0
    assert mixture.mixture(nothing).count() == 0
    assert repetition.repetition(nothing).count() == 0
    assert language_model.quality(nothing, nothing).count() == 0
    assert toxicity.toxicity(nothing, nothing.withColumn("toxic", F.lit(1))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(vectors, vectors).count() == 0
    records.write_sequences(nothing, str(tmp_path / "none"), tokenizer_path("byte_bpe_50k.json"))
    assert records.read_sequences(spark, str(tmp_path / "none")).count() == 0
