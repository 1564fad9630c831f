"""All stages of the corpus pipeline on small made-up tables."""

import os
import random

import tiktoken

import corpus_pipeline
from matchday.llm import byte_bpe, jobs
from matchday.llm.packing import SPLIT_PATTERN

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, near_copy_key string"


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def test_good_documents_reach_the_end_once_and_whole(spark, scratch):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghijklmnoprstuvwéß") for _ in range(rng.randint(3, 9))) for _ in range(900)]
    make = lambda size: " ".join(rng.choice(words) for _ in range(size))
    texts = [make(rng.randint(60, 200)) for _ in range(60)]
    texts += [texts[0]] * 8 + [texts[1] + " tail"]  # copies and a near copy
    shared = "a line of more than forty characters that many documents share"
    texts += [make(80) + "\n" + shared for _ in range(7)]
    texts += [None, "", " \n\t", "short", "la " * 400, make(9000)]
    rows = [(i, text, rng.choice(["en", None]), rng.choice(["web", "books"]), len(text or ""), 1, "x") for i, text in enumerate(texts)]
    out = corpus_pipeline.run(spark, write(spark, scratch, rows)).collect()
    ranks = byte_bpe.read_ranks(jobs.rank_file())
    library = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len({r.doc_id for r in out}) > 20
    assert len({r.doc_id for r in out} & {0, *range(60, 68)}) <= 1 and len({r.doc_id for r in out} & {1, 68}) <= 1
    for row in out:
        text = texts[row.doc_id]
        kept = text if row.doc_id == 75 else text.replace("\n" + shared, "")
        assert library.decode(row.ids) in (text, kept)


def test_a_text_left_with_white_space_alone_goes(spark):
    line = "a line of more than forty characters that many documents share"
    rows = [(i, f"\t{line}\n\n", "en", "web", 9, 1, "x") for i in range(9)]
    left = corpus_pipeline.without_shared_lines(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert [r.doc_id for r in left] == [8]


def test_no_documents(spark, scratch):
    assert corpus_pipeline.run(spark, write(spark, scratch, [])).collect() == []
