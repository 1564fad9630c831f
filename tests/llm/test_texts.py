"""Text operators against plain one-text-at-a-time versions, on small made-up texts with odd rows."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from matchday.llm import ngram_model, byte_bpe, jaccard_join, jobs, language, line_dedup, mixing, passages, repetition

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, keys string, count long"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(text, lower=False):
    return WORD.findall((text or "").translate(LOWER) if lower else text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared lines and passages, and texts that are null, empty or one word."""
    rng = random.Random(3)
    vocabulary = [a + b for a in ("Th", "an", "éo", "st", "ou", "mi") for b in ("er", "ing", "ñ", "tion", "a", "le", "ß")]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, line = make(60), "A line of more than forty characters that many share"
    out = [None, "", " \n\t", "one", "one", "it's we'll  1234\r\n '　x", "x" * 30_000, make(9000)]
    for i in range(60):
        text = make(rng.randint(20, 120))
        if i % 5 == 0:
            text = f"{text}\n {line.upper() if i % 2 else line}\t\n{make(5)}"
        if i % 7 == 0:
            text += " " + passage
        out.append(text)
        if i % 6 == 0:
            out.append(text)
        if i % 4 == 0:
            parts = text.split(" ")
            parts[len(parts) // 2] = "changed"
            out.append(" ".join(parts))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "src" if i % 3 else None, len(t or ""), 1, "x", 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_tokens_equal_the_library_and_decode_to_the_text(docs, empty, texts):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(jobs.rank_file()), special_tokens={})
    encoded = byte_bpe.encode(docs, jobs.rank_file())
    ids, decoded = by_id(encoded), by_id(byte_bpe.decode(encoded, jobs.rank_file()))
    for i, text in texts.items():
        assert ids[i].ids == library.encode_ordinary(text or "")
        assert bytes(decoded[i].decoded) == (text or "").encode()
    assert byte_bpe.decode(byte_bpe.encode(empty, jobs.rank_file()), jobs.rank_file()).count() == 0


def test_contractions_and_white_space_split_like_the_library():
    ranks = byte_bpe.read_ranks(jobs.rank_file())
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng, parts = random.Random(1), ["'", "s", "re", "ll", "l", "d", " ", "\n", "\t", "1", "²", "!", "é", "🙂", "　", "R", "\x1c"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    ids, ends, _ = byte_bpe.Encoder(ranks).encode(made)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode_ordinary(t) for t in made]


def test_shared_lines_stay_in_the_last_document_only(docs, empty, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    found = by_id(line_dedup.drop_shared_lines(docs))
    dropped = 0
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (found[i].text or "", found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        dropped += len(lines) - len(kept)
    assert dropped > 5
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_near_duplicate_groups_equal_all_pairs(docs, empty, texts):
    sets = {}
    for i, text in texts.items():
        w = words(text, lower=True)
        sets[i] = {tuple(w[j:j + 4]) for j in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(jaccard_join.near_duplicates(docs))
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {i: (len(sets[i]), group[i]) for i in texts}
    assert len(set(group.values())) < len(texts) - 10
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_one_document_of_each_group_stays_with_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text + " more"), (3, "another text"), (None, None)]
    kept = jaccard_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(kept.collect(), key=str) == sorted([(1, text), (3, "another text"), (None, None)], key=str)


@pytest.mark.parametrize("size, joined", [(1, 4096), (4, 3), (35, 4096)])
def test_passages_equal_a_count_of_all_runs(docs, empty, texts, monkeypatch, size, joined):
    monkeypatch.setattr(passages, "JOINED_PLACES", joined)
    runs = Counter(tuple(w[i:i + size]) for w in map(words, texts.values()) for i in range(len(w) - size + 1))
    found = by_id(passages.drop_repeated_passages(docs, size))
    for i, text in texts.items():
        w = words(text)
        gone = {j for s in range(len(w) - size + 1) if runs[tuple(w[s:s + size])] > 1 for j in range(s, s + size)}
        assert (found[i].text, found[i].n_removed) == (" ".join(x for j, x in enumerate(w) if j not in gone), len(gone))
    assert passages.drop_repeated_passages(empty).count() == 0


def test_only_compacted_paths_are_removed(spark, monkeypatch):
    """Two passages that always follow each other are one path; without paths, nothing goes."""
    run = " ".join(f"w{i}" for i in range(50))
    rows = spark.createDataFrame([(1, f"a {run} b"), (2, f"{run}"), (3, "alone"), (4, f"c\n{run}")], "doc_id long, text string")
    found = by_id(passages.drop_repeated_passages(rows))
    assert {i: (row.text, row.n_passages) for i, row in found.items()} == {1: ("a b", 1), 2: ("", 1), 3: ("alone", 0), 4: ("c", 1)}
    compact = passages.compact_paths
    monkeypatch.setattr(passages, "compact_paths", lambda places: compact(places).where("false"))
    assert {row.n_removed for row in passages.drop_repeated_passages(rows).collect()} == {0}


def test_quality_measures_equal_a_search_of_all_pairs(spark, empty):
    rng = random.Random(2)
    made = [" ".join(rng.choice(["a", "bé", "c#"] + [f"d{k}" for k in range(rng.randint(1, 9))]) for _ in range(rng.randint(0, 60)))
            for _ in range(80)] + [None, "", "a\na\n\nb"]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = by_id(repetition.judge_quality(rows, min_words=5, min_repeat=4))
    for i, text in enumerate(made):
        w = words(text)
        threes = Counter(tuple(w[j:j + 3]) for j in range(len(w) - 2))
        again = {k for j in range(len(w) - 2) if threes[tuple(w[j:j + 3])] > 1 for k in range(j, j + 3)}
        longest, inside = 0, set()
        for a in range(len(w)):
            for b in range(a + 1, len(w)):
                n = 0
                while b + n < len(w) and w[a + n] == w[b + n]:
                    n += 1
                if n >= 4:
                    longest, inside = max(longest, n), inside | {*range(a, a + n), *range(b, b + n)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_covered_words, row.longest_repeat) == (
            len(w), sum(map(len, w)), len(again), len(inside), longest)
        assert row.base_failed == (len(w) < 5 or 2 * len(again) > len(w))
        assert row.kept <= (not row.base_failed)
    assert found[len(made) - 1].n_dup_lines == 1
    assert repetition.judge_quality(empty).count() == 0


def test_scores_equal_a_plain_model_and_probabilities_sum_to_one(docs, empty, texts):
    tokens = {i: ["<s>", "<s>", *words(t, lower=True), "</s>"] for i, t in texts.items()}
    runs = lambda t: zip(t, t[1:], t[2:])
    triples = Counter(run for i, t in tokens.items() if i % 4 for run in runs(t))
    pairs = Counter(run[1:] for run in triples)
    follows, single = Counter(w for _, w in pairs), Counter()
    for (_, _, w), n in triples.items():
        single[w] += n
    off = {k: ngram_model.discounts([sum(n == m for n in c.values()) for m in (1, 2, 3, 4)])
           for k, c in ((3, triples), (2, pairs), (1, follows))}
    leads, freed = Counter(), Counter()
    for counts in (triples, pairs):
        for run, n in counts.items():
            leads[run[:-1]] += n
            freed[run[:-1]] += off[len(run)][min(n, 3)]
    unseen = sum(off[1][min(n, 3)] for n in follows.values()) / len(pairs)

    def chance(*run):
        if len(run) == 1:
            return unseen / (len(single) + 1) + max(follows[run[0]] - off[1][min(follows[run[0]], 3)], 0) / len(pairs)
        n, shorter = (triples if len(run) == 3 else pairs)[run], chance(*run[1:])
        if not leads[run[:-1]]:
            return shorter
        return (max(n - off[len(run)][min(n, 3)], 0) + freed[run[:-1]] * shorter) / leads[run[:-1]]

    for before in (("ther", "aning"), ("<s>", "<s>"), ("<s>", "ther")):
        assert sum(chance(*before, w) for w in [*single, "never seen"]) == pytest.approx(1)
    model = ngram_model.train(docs.where("doc_id % 4 != 0"))
    assert (model.tokens, model.distinct) == (sum(single.values()), len(single))
    for i, row in by_id(ngram_model.score_texts(docs, model)).items():
        assert row.score == pytest.approx(sum(math.log10(chance(*run)) for run in runs(tokens[i])))
        assert row.n_known == sum(single[w] > 0 for w in tokens[i][2:])
    untrained = ngram_model.train(empty)
    assert all(row.score == 0 for row in ngram_model.score_texts(docs.where("text = ''"), untrained).collect())


def test_a_model_takes_few_bytes_for_each_run_of_words(spark):
    """Invented texts of 200,000 words, drawn from 5,000 different ones."""
    draw = random.Random(3)
    texts = [[f"w{draw.randrange(5_000)}" for _ in range(1_000)] for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    folder = Path(ngram_model.train(docs).triples.folder.removeprefix("file:")).parent
    runs = {run for t in texts for run in zip(t, t[1:], t[2:])}
    assert sum(f.stat().st_size for f in folder.rglob("*") if f.is_file()) < 15 * len(runs)


def test_words_beside_a_very_frequent_one_are_counted_apart(spark):
    """Invented text of 300,000 different words with the same word before each."""
    text = " ".join(f"the w{i}" for i in range(300_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = ngram_model.score_texts(docs, ngram_model.train(docs)).first()
    total = 600_001 + 300_002 + 1  # all words, different ones and an unseen one; the end of the text is a word too
    assert (row.n_tokens, row.n_known) == (600_001, 600_001)
    once = 300_001 * math.log10(2 / total)
    assert row.base_score == pytest.approx(once + 300_000 * math.log10(300_001 / total), rel=1e-12)


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = found.where("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_texts_without_letters_or_profiles(docs, empty):
    found = by_id(language.predict_language(docs, language.learn_profiles(docs)))
    assert [(found[i].lang_pred, found[i].score) for i in (0, 1, 2)] == [("und", 0.0)] * 3
    assert found[3].lang_pred == "en" and 0 <= found[3].score <= 1
    assert {r.lang_pred for r in language.predict_language(docs, language.learn_profiles(empty)).collect()} == {"und"}


def test_raking_meets_all_margins_and_the_sample_keeps_them(spark, docs, empty):
    import numpy as np

    table = np.random.default_rng(1).random((4, 3, 2)) * 100
    targets = [np.array(t) for t in ([0.1, 0.2, 0.3, 0.4], [0.5, 0.3, 0.2], [0.6, 0.4])]
    fitted = mixing.rake(table, targets)
    for axis, target in enumerate(targets):
        assert fitted.sum(axis=tuple(i for i in range(3) if i != axis)) == pytest.approx(target, abs=1e-5)
    rows = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b c d' AS text", "IF(id % 10 = 0, 'de', 'en') AS lang", "IF(id % 4 = 0, 'x', 'y') AS source")
    mixed = mixing.mix_sources(rows, keep=0.4, targets={"lang": {"de": 0.2, "en": 0.8}})
    total, german = mixed.agg(F.sum("mix_weight"), F.sum(F.when(F.col("lang") == "de", F.col("mix_weight")))).first()
    assert total == pytest.approx(8000, rel=0.05) and german / total == pytest.approx(0.2, rel=0.1)
    assert mixing.mix_sources(docs).count() <= docs.count()
    assert mixing.mix_sources(empty).count() == 0


def test_topics_by_words_lines_and_addresses(spark):
    # Texts, numbers and addresses are made up for the test.
    made = {
        "legal": ["Under this licence", "COPYRIGHT 1999", "x\nAll Rights Reserved.", "no WARRANTY;\n"],
        "code": ["def f(x):", "a\n  class A", "function go", "x\nvar y", "const z", "import os", "if (a) {  \nb", "a = 1;"],
        "contact": ["call +49 (30) 123-4567", "a.b@c-d.org", "HTTPS://x.org"],
        "prose": ["they return home", "we import goods", "licensed", "a @ b", "1 + 1", "various constants; defined", ""],
    }
    rows = spark.createDataFrame([(name, text) for name in made for text in made[name]], "topic string, text string")
    assert [r for r in rows.withColumn("found", mixing.topic_of(F.col("text"))).collect() if r.topic != r.found] == []


def test_small_sources_get_their_own_shares(spark):
    rows = spark.range(40_000).selectExpr(
        "id AS doc_id", "'a b c d' AS text", "'en' AS lang", "IF(id % 400 = 0, 'wiki', 'web') AS source")
    mixed = mixing.mix_sources(rows, keep=0.4, targets={"source": {"wiki": 0.2, "web": 0.8}})
    found = {r.source: r.weight for r in mixed.groupBy("source").agg(F.sum("mix_weight").alias("weight")).collect()}
    assert found == {"wiki": pytest.approx(3200), "web": pytest.approx(12800, rel=0.05)}
    cells = spark.range(1200).coalesce(1).selectExpr(
        "'s' || id % 300 AS source", "'l' || id % 2 AS lang", "'t' || id DIV 600 AS topic", "100 + id % 300 * 5 + id % 7 AS tokens")
    cells = cells.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")).coalesce(1).cache()
    sums = {r.source: r.t for r in cells.groupBy("source").agg(F.sum("tokens").alias("t")).collect()}
    local, spread = ({r[:3]: r.rate for r in mixing.cell_rates(cells, 0.5, 0.7, {}, most).collect()} for most in (1 << 21, 0))
    assert len(local) == cells.count() and local == pytest.approx(spread, rel=1e-3)
    drawn = Counter()
    for r in cells.collect():
        drawn[r.source] += local[r[:3]] * r.tokens
    scale = 0.5 * sum(sums.values()) / sum(t ** 0.7 for t in sums.values())
    assert drawn == pytest.approx({s: scale * t ** 0.7 for s, t in sums.items()}, rel=0.01)


def test_the_mix_of_the_pipeline_repeats_rare_documents(spark):
    rows = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b c d' AS text", "'en' AS lang", "IF(id % 1000 = 0, 'rare', 'common') AS source")
    weights = {r.source: r.w for r in mixing.mix_sources(rows).groupBy("source").agg(F.sum("mix_weight").alias("w")).collect()}
    mixed = corpus_pipeline.balanced_mix(spark, rows, "")
    assert mixed.columns == rows.columns and weights["rare"] > 60
    found = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert found == {"rare": pytest.approx(weights["rare"], rel=0.2), "common": pytest.approx(weights["common"], rel=0.05)}
