"""Phrase mining, item search and packing against plain versions, on small made-up texts with odd rows."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchday.llm import collocations, jobs, lexical_search, packing

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, score long, length string, rank int, w1 string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts in two languages and none: set phrases, copies, and texts that are null, empty or very long."""
    rng = random.Random(5)
    vocabulary = ["Red", "card", "the", "of", "a", "goal", "ñandú", "été", "x\x01", "it's", "12th"]
    def make(size):
        parts = [rng.choice([*vocabulary, "extra time", "of the match", "Extra\ttime"]) for _ in range(size)]
        return "".join(part + rng.choice([" ", " ", "  ", ", ", ".\n", "\t"]) for part in parts)
    texts = [None, "", " \n.", "one", "one", "one", "a" * 20_000, "é" * 3000, make(12_000), make(3000)]
    texts += [make(rng.randint(1, 90)) for _ in range(70)]
    texts += texts[-8:]
    return [(i if i != 40 else None, text, rng.choice(["en", "fr", None]), 1, "x", 2, "y") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_phrases(rows, least, most, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for part in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", part)
            words[lang or "und"] += len(found)
            for size in range(1, most + 1):
                for i in range(len(found) - size + 1):
                    counts[lang or "und"][tuple(found[i:i + size])] += 1
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p))
                  for i in range(len(p) - size + 1) if count[p[i:i + size]] <= a}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("group_rows", [400_000, 300, 8])
def test_phrases_match_a_plain_count_however_they_are_grouped(docs, rows, group_rows):
    found = collocations.mine_phrases(docs, min_count=6, max_words=4, top=50, group_rows=group_rows)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 6, 4, 50)


def test_phrase_scores_need_more_than_64_bits(spark):
    # The product of these counts passes 2**63, the score doesn't.
    row = spark.sql("SELECT (1000BD * CAST(4000000000000 AS DECIMAL(16)) * CAST(90000000000000 AS DECIMAL(18)))"
                    " DIV (CAST(5000000000000 AS DECIMAL(18)) * CAST(6000000000000 AS DECIMAL(18))) AS score").first()
    assert row.score == 12_000


def test_phrases_of_no_documents(empty):
    assert collocations.mine_phrases(empty).collect() == []


def plain_search(rows, items, k):
    term = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms_of = lambda text: term.findall((text or "").translate(LOWER))
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text, *_ in rows]
    documents = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms_of(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * sum(c.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms if c[w])
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [256, 2])
def test_search_matches_a_score_of_every_document(spark, docs, rows, block):
    items = [(1, "extra time, of the Match!"), (2, "ñandú été"), (3, None), (4, "nowhere"), (4, "12th goal"), (5, ""),
             (None, "one"), (6, "red card x"), (7, "the the of a it's goal")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.search_documents(docs, frame, k=5, block_items=block)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(rows, items, 5)


def test_search_without_items_or_documents(spark, docs, empty):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "goal")], "item_id long, text string")
    assert lexical_search.search_documents(docs, none).collect() == []
    assert lexical_search.search_documents(empty, one).collect() == []


@pytest.mark.parametrize("leaf,levels", [(32, 64), (1, 64), (2, 5)])
def test_branches_left_out_hold_no_better_document(monkeypatch, leaf, levels):
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(lexical_search, "MOST_LEVELS", levels)
    rng = np.random.default_rng(1)
    held = rng.random((300, 20)) < np.linspace(0.9, 0.05, 20)
    held[:20] = np.tri(20, dtype=bool)  # each one a beginning of the next
    tf = rng.integers(1, 6, held.shape) * held
    first = np.concatenate([[0], np.cumsum(held.sum(1))])
    lengths, weights = rng.integers(10, 300, 300), rng.integers(0, 9000, (6, 20)).astype(float)
    tree = lexical_search.DocumentTree(np.arange(300), lengths, first, np.nonzero(held)[1], tf[held], 20)
    best = lexical_search.Best(weights, 10)
    best.search(tree)
    every = weights @ lexical_search.term_part(tf, lengths[:, None]).T.astype(float)
    for item in range(6):
        order = np.lexsort((np.arange(300), -every[item]))[:10]
        assert best.ids[item].tolist() == order.tolist()


def test_plan_places_every_piece_and_wastes_little():
    rng = random.Random(2)
    histogram = Counter(min(1024, int(rng.expovariate(1 / 300)) + 1) for _ in range(5000))
    histogram[1024] += 100_000
    plan = packing.plan_sequences(dict(histogram))
    used, ranked = Counter(), defaultdict(list)
    for length, rank, pieces, copies, sequence, start in plan:
        ranked[length].append((rank, pieces))
        for i in range(pieces) if length < 1024 else ():
            used[sequence + i // copies] += length
        assert start + copies * length <= 1024
    for length, parts in ranked.items():
        ends = [0, *(rank + pieces for rank, pieces in sorted(parts))]
        assert [rank for rank, _ in sorted(parts)] == ends[:-1] and ends[-1] == histogram[length]
    least = -(-sum(n * count for n, count in histogram.items() if n < 1024) // 1024)
    assert max(used.values()) <= 1024 and len(used) <= least * 1.01 + 1


def test_packed_documents_hold_the_library_s_tokens_without_gaps(docs, rows):
    size = 64
    packed = packing.pack_pieces(packing.token_pieces(docs, jobs.rank_file(jobs.PACKED_RANK_FILE), 2, size), size).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc_id, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
        want += [(doc_id, i, a, ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    got = [(row.doc_id, row.piece, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in packed]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= size


def test_white_space_without_end_and_odd_tables(spark, empty):
    ranks = jobs.rank_file(jobs.PACKED_RANK_FILE)
    blank = spark.createDataFrame([(1, " " * 2_000_000 + "a")], "doc_id long, text string")
    assert packing.token_pieces(blank, ranks, 2).agg(F.sum("length")).first()[0] > 1000
    assert packing.pack_pieces(packing.token_pieces(empty, ranks, 2)).collect() == []
    clashing = spark.createDataFrame([(3, "x", 1), (3, "y", 2)], "length long, sequence_id string, first_rank int")
    packed = packing.pack_pieces(clashing, 8).orderBy("offset").collect()
    assert [(row.length, row.first_rank in (1, 2), row.offset) for row in packed] == [(3, True, 0), (3, True, 3)]
