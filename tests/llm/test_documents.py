"""Document operators against brute force on small, made-up texts, odd rows included."""

import base64
import hashlib
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, language_model, languages, mixing, near_duplicates, quality
from tallyspark.llm import repeated_passages, texts, token_lengths, toxicity, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, plan_source string, places string"
draw = random.Random(5)
VOCABULARY = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(draw.choice(VOCABULARY) for _ in range(n))


def edited(text: str, words: int) -> str:
    parts = text.split(" ")
    for _ in range(words):
        parts[draw.randrange(len(parts))] = draw.choice(VOCABULARY)
    return " ".join(parts)


@pytest.fixture(scope="module")
def rows():
    base = [prose(120) for _ in range(12)]
    passage = prose(60)
    found = base + [edited(base[0], i) for i in range(1, 9)] + [base[1]] * 3
    found += [f"{prose(10)} {passage} {prose(10)}" for _ in range(4)]
    found += [None, "", " \n\t", "one", "one two", "ÀÉ über\x0bstraße", "x" * 300, "y" * 60 + "x" * 120, prose(20_000)]
    return [(i, t, None if i % 9 == 0 else "xx", ["b", "a", None][i % 3], len(t or ""), "clash", "clash") for i, t in enumerate(found)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # One row twice, and one without an id.
    return spark.createDataFrame([*rows, rows[3], (None, prose(30), "xx", "a", 1, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80), (3, 50)])
def test_near_duplicate_groups_equal_all_pairs(docs, rows, words, percent):
    sets = {r[0]: shingle_set(r[1], words) for r in rows}
    least = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    got = near_duplicates.near_duplicate_groups(docs, words, percent).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), least[r.doc_id], least[r.doc_id] == r.doc_id)


def test_near_duplicates_go_whatever_other_columns_are_called(spark):
    text = prose(60)
    rows = [(1, text, "a", 0), (2, text + " more", "b", 0), (3, prose(60), "c", 0), (None, text, "d", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, kept int")
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r[0] for r in left.collect()} == {1, 3, None}


def test_required_matches_follow_from_the_similarity():
    assert [near_duplicates.signature_size(p) for p in (85, 80, 60, 50)] == [(32, 16), (40, 18), (40, 9), (40, 6)]
    with pytest.raises(ValueError):
        near_duplicates.signature_size(20)


def test_repeated_bytes_equal_a_scan_of_all_strings(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in repeated_passages.repeated_bytes(spark, str(tmp_path)).collect()}
    seen = set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            if window in seen:
                gone[i : i + 50] = True
        seen.update(windows)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        r = got[doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), gone.sum(), runs)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_a_common_phrase_in_different_surroundings_is_no_repeat(spark):
    # So many that some texts would agree in a hash of 32 bits.
    around = np.random.default_rng(7).integers(97, 123, (300_000, 16), np.uint8).tobytes().decode()
    phrase = "".join(draw.choices("ABCDEFGHIJ", k=34))
    texts = {around[i : i + 8] + phrase + around[i + 8 : i + 16] for i in range(0, len(around), 16)}
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": range(len(texts)), "text": sorted(texts)}))
    assert repeated_passages.repeated_places(docs).count() == 0


def test_repeated_passages_stay_in_the_first_document(docs, rows):
    out = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(docs).collect()}
    first, *later = [r for r in rows if r[0] in range(23, 27)]
    assert out[first[0]].text == first[1]
    for doc_id, text, *_ in later:
        assert len(out[doc_id].text.split()) == 20 and out[doc_id].n_chars == len(out[doc_id].text)


def test_mix_meets_targets(spark, docs, no_docs):
    shares = mixing.targets([100, 10, 10], [5, 2, 1])
    assert sum(shares) == pytest.approx(120) and all(s <= 3 * n for s, n in zip(shares, [100, 10, 10]))
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"), F.when(F.col("id") % 4 > 0, F.lit("a")).alias("source"))
    sized = many.select("source", mixing.word_count("text").alias("size"), mixing.document_key("doc_id", "text").alias("key"))
    mixed = mixing.take(sized, mixing.mixing_plan(sized)).groupBy("source").agg(F.first("target").alias("t"), F.sum("taken").alias("n"))
    assert all(abs(r.n - r.t) <= 1 for r in mixed.collect())
    assert set(mixing.mix_documents(docs).columns) == {*docs.columns, "copies", "taken"}
    assert mixing.mix_documents(no_docs).count() == 0


def test_sources_of_one_large_document_meet_their_targets(spark, tmp_path):
    texts = [(i, "w " * n, source) for i, (n, source) in enumerate([(9000, "a"), (3, "a"), (8000, "b"), (2, "b"), (7000, "c"), (60, None), (60, None)])]
    spark.createDataFrame(texts, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.mixed_words(spark, str(tmp_path)).collect()
    for target in {r.target for r in found}:
        assert abs(sum(r.taken for r in found if r.target == target) - target) <= 1
    assert all(0 <= r.taken <= 3 * r["size"] for r in found)


def test_edit_distance_equals_dynamic_programming():
    for _ in range(60):
        pattern, text = ("".join(draw.choices("abc", k=draw.randint(*k))) for k in ((1, 12), (0, 25)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            before, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
        assert decontamination.edit_distance_within(pattern, text) == min(row)


def test_benchmark_items_are_found_despite_small_edits(spark, docs, rows):
    item = rows[5][1][100:300]
    changed = item[:50] + "?" + item[51:120] + item[122:]
    items = spark.createDataFrame([(1, changed), (2, prose(30)), (3, None), (4, "short")], "item_id long, text string")
    left = {r.doc_id for r in decontamination.drop_contaminated(docs, items).select("doc_id").collect()}
    assert {r[0] for r in rows} - left == {5}


def test_short_benchmark_items_are_found_as_whole_words():
    finder = decontamination.Finder([(1, "Who wrote Emma?"), (2, "cat"), (3, "?!"), (4, " "), (5, "Who wrote Emmy?")])
    assert finder.find("Concatenate: who  wrote Emma?!") == [{"item_id": 1, "distance": 0}]
    assert [f["item_id"] for f in finder.find("concatenate a cat.")] == [2]


def test_languages_are_told_apart_and_odd_texts_rejected(spark, no_docs):
    # Made-up languages over different letters.
    word = lambda letters: "".join(draw.choices(letters, k=5))
    texts = [(i, " ".join(word(("abcde", "fghij")[i % 2]) for _ in range(30)), ("aa", "ff")[i % 2]) for i in range(80)]
    model = languages.learn_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    odd = [(100, None, None), (101, "123 !?", None), (102, "日本語の文章です", None), (103, "ABCDE", None)]
    rows = spark.createDataFrame([*texts, *odd], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in rows.select("doc_id", "lang", languages.language_of(F.col("text"), model).alias("f")).collect()}
    assert all(got[i].f.lang == lang and got[i].f.accepted for i, _, lang in texts)
    assert [got[i].f.lang for i in (100, 101)] == ["und", "und"] and not any(got[i].f.accepted for i in (100, 101, 102))
    assert got[103].f.lang == "aa"
    assert languages.keep_identified(no_docs).count() == 0


def test_texts_are_scored_once(docs):
    plan = languages.keep_identified(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_unknown_languages_and_noise_go_despite_odd_labels(spark):
    # Made-up languages, each with its own syllables. Some labelled texts are made-up noise.
    pick = random.Random(3)
    joined = lambda parts, n: " ".join("".join(pick.choices(parts, k=pick.randint(2, 4))) for _ in range(n))
    letters = "abcdefghijklmnopqrstuvwxyz"
    *known, unknown = ([a + b for a, b in zip(pick.choices(letters, k=40), pick.choices(letters, k=40))] for _ in range(4))
    learned = [(i, joined(known[i % 3], pick.randint(5, 150)), "abc"[i % 3]) for i in range(600)]
    learned += [(600 + i, joined(letters, n), "abc"[i % 3]) for i, n in enumerate([1, 1, 1, 3, 3, 3, 30, 30, 30, 90, 90, 90])]
    model = languages.learn_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    held_out = [(joined(known[i % 3], 10 + i), "abc"[i % 3]) for i in range(90)]
    held_out += [(joined(parts, 20 + i), None) for i in range(90) for parts in (unknown, letters)]
    found = spark.createDataFrame(held_out, "text string, lang string").select("lang", languages.language_of(F.col("text"), model).alias("f"))
    for r in found.collect():
        assert r.f.accepted == (r.lang is not None) and r.lang in (None, r.f.lang)


def test_toxic_words_are_learned(spark):
    # Made-up insults mark the toxic texts.
    texts = [(i, prose(60) + (" vileword foulword " if i % 5 == 0 else " ") + prose(20), int(i % 5 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(labelled.where("doc_id < 450"))
    scored = labelled.where("doc_id >= 450").select("toxic", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == r.toxic for r in scored]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("a",)], "text string").select(toxicity.toxicity(F.col("text"), model).alias("s"))
    assert all(0 <= r.s <= 1 for r in odd.collect())


def test_base_scores_equal_counts_and_the_model_beats_them(docs):
    marked = docs.select("doc_id", (F.coalesce("doc_id", F.lit(0)) % 5 == 1).alias("held_out"), "text")
    model, rare = language_model.learn_language_model(marked.where("NOT held_out"))
    tokens = lambda text: [*(text or "").encode().lower().split(), b" "]
    counts: dict = {}
    for r in marked.where("NOT held_out").collect():
        for token in tokens(r.text):
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    texts = {r.doc_id: r.text for r in marked.collect()}
    for r in language_model.score_documents(marked, model, rare).collect():
        own = tokens(texts[r.doc_id])
        base = sum(np.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_the_network_learns_from_documents_outside_its_first_sample(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SAMPLE", 0)
    # Every word has one successor, which word counts can't tell.
    text = lambda i: " ".join(VOCABULARY[(i + j) % 40] for j in range(60))
    docs = spark.createDataFrame([(i, i % 5 == 1, text(i)) for i in range(2000)], "doc_id long, held_out boolean, text string")
    scored = language_model.score_documents(docs, *language_model.learn_language_model(docs.where("NOT held_out")))
    gain = scored.where("held_out").agg(F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens"))).first()[0]
    assert gain > 0.05


def test_top_k_equals_all_scores(spark):
    values = np.random.default_rng(3).normal(size=(300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (None, [1.0] * 8)]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * values).astype(int)
    expected = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert [tuple(r) for r in got] == expected


def test_context_limits_equal_direct_sums(spark):
    lengths = [0, 0, 3, 5, 5, 1500, 4000]
    got = token_lengths.context_limits(spark.createDataFrame([(n,) for n in lengths], "tokens long")).collect()
    assert {r.context_limit for r in got} == set(lengths)
    for r in got:
        fitting = [n for n in lengths if n <= r.context_limit]
        assert (r.fitting, r.tokens_fitting, r.tokens_total) == (len(fitting), sum(fitting), sum(lengths))
        assert r.tokens_truncated == sum(min(n, r.context_limit) for n in lengths)


def test_long_white_space_is_counted_exactly():
    pieces = [bytes([i]) for i in range(256)] + [b" " * 2**i for i in range(1, 6)] + [b" a"]
    counter = token_lengths.Counter(b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces)))
    assert counter.count(" " * 3_200_000) == 100_000
    for text in (" " * 12_001 + "a b", "a" + " " * 11_000, "x\n" + " \t" * 9000 + "\n?", "a\x1c" + " " * 10_001 + "\u3000é"):
        assert counter.count(text) == len(counter.encode(text))


def test_windows_scored_in_groups_give_the_same_scores(monkeypatch):
    column = pa.array([prose(n) for n in (3, 900, 40, 2000)] + ["", None])
    toxic = np.array([0, 1, 0, 1, 0, 0])
    odds = toxicity._odds(column, toxic)
    model = toxicity.Toxicity(*odds, toxicity._train(column, toxic, *odds))
    scores = lambda: [toxicity._logits(inputs, at, model.weights) for block in texts.blocks(column) for inputs, offsets in [toxicity._word_inputs(block, *odds)] for at, _ in [toxicity._windows(offsets)]]
    whole = scores()
    monkeypatch.setattr(toxicity, "GROUP", 7)
    assert np.allclose(np.concatenate(whole), np.concatenate(scores()), atol=1e-5)


def test_resampling_prefers_good_text_and_takes_the_share(spark):
    texts = [(i, prose(50) if i % 2 else " ".join(["buy", "now"] * 25 + [prose(3)]), i % 2 == 1 and i % 3 == 0) for i in range(200)]
    out = quality.resample(spark.createDataFrame(texts, "doc_id long, text string, good boolean"), 0.5).collect()
    chosen = [r.doc_id for r in out if r.selected]
    assert len(chosen) == 100 and np.mean([i % 2 for i in chosen]) > 0.95


def test_sampled_ids_are_about_as_many_as_asked_for(spark):
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    ids = ids.unionByName(ids).unionByName(spark.createDataFrame([(None,)], "doc_id long"))
    found = [r.doc_id for r in quality.sampled_ids(ids, 500).collect()]
    assert len(found) == len(set(found)) and 400 < len(found) < 600 and None not in found
    assert quality.sampled_ids(ids, 10_000).count() == 5000
