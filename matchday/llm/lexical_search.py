"""Ranked search for the documents that share the most telling terms with an item.

Documents are reduced to the terms that occur in some item. Ordered from the most
to the least frequent term, these vectors form a tree in which documents with the
same frequent terms share a path. Every node knows the most that each term occurs in a
document below it, and the least length factor, and so the highest score that an item
can reach there. The search goes down depth first, towards high bounds, and leaves out a
branch for every item that already has enough better documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.components import settle
from matchday.llm.hash_arrays import gather
from matchday.llm.words import cut, pieces, translated

# Items that are searched for together and documents in one tree.
BLOCK_ITEMS = 256
TREE_DOCUMENTS = 8192
# A node with so few documents, or so many nodes above it, isn't split.
LEAF_DOCUMENTS = 32
MOST_LEVELS = 64

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERMS_ONLY = np.arange(256, dtype=np.uint8)
_TERMS_ONLY[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term, A-Z in lower case, and the index of each text's first term."""
    found = cut(translated(texts, _TERMS_ONLY))
    return found.hashes(lower=True), found.first


def term_part(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences add for each unit of a term's weight, by the document's length factor."""
    return 1_000_000_000 * tf // np.maximum(1000 * tf + 8 * length, 1)


def length_factor(terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """A document's length in percent of the average one's, nine tenths of it, and a tenth that all documents share."""
    return 10 + 90 * terms * documents // all_terms


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


@dataclass
class Node:
    start: int  # of its documents, in the order of the tree
    stop: int
    most: np.ndarray  # occurrences of each term in a document below
    least: int  # length factor of a document below
    children: list[Node]


class DocumentTree:
    """Term counts of documents, the most frequent terms first, as a tree of shared beginnings."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, first: np.ndarray, terms: np.ndarray, tf: np.ndarray, width: int):
        """``terms`` are numbers below ``width``, ascending in each document, whose first is at ``first``."""
        coded = terms.astype(">u4")
        keys = [coded[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
        counts = np.diff(first)[order]
        self.ids, self.lengths, self.width = ids[order], lengths[order], width
        self.first = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(self.first[-1]) + np.repeat(first[:-1][order] - self.first[:-1], counts)
        self.terms, self.tf = terms[at], tf[at]
        self.root = self._grow(0, len(keys), 0, 0)

    def _grow(self, start: int, stop: int, depth: int, level: int) -> Node:
        """The node of documents that share their first ``depth`` terms, with ``level`` nodes above it."""
        if stop - start <= LEAF_DOCUMENTS or level == MOST_LEVELS:
            return self._leaf(start, stop)
        # A path on which nothing branches is one step: go on to the end of what first and last document share.
        one, other = (self.terms[self.first[i]:self.first[i + 1]] for i in (start, stop - 1))
        shared = min(len(one), len(other))
        apart = np.flatnonzero(one[:shared] != other[:shared])
        depth = int(apart[0]) if len(apart) else shared
        ended = self.first[start + 1:stop + 1] - self.first[start:stop] <= depth
        next_term = np.where(ended, -1, self.terms[np.minimum(self.first[start:stop] + depth, len(self.terms) - 1)])
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(next_term)) + 1, [stop - start]]) + start
        if len(cuts) == 2:  # equal vectors
            return self._leaf(start, stop)
        # Neighbouring small branches share a leaf.
        children, open_at = [], start
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a > LEAF_DOCUMENTS:
                children += [self._leaf(open_at, a)] if a > open_at else []
                children.append(self._grow(a, b, depth + 1, level + 1))
                open_at = b
            elif b - open_at > LEAF_DOCUMENTS:
                children.append(self._leaf(open_at, a))
                open_at = a
        children += [self._leaf(open_at, stop)] if stop > open_at else []
        most = children[0].most
        for child in children[1:]:
            most = np.maximum(most, child.most)
        return Node(start, stop, most, min(child.least for child in children), children)

    def _leaf(self, start: int, stop: int) -> Node:
        most = np.zeros(self.width, np.int64)
        held = slice(self.first[start], self.first[stop])
        np.maximum.at(most, self.terms[held], self.tf[held])
        return Node(start, stop, most, int(self.lengths[start:stop].min()), [])

    def parts(self, start: int, stop: int) -> np.ndarray:
        """``term_part`` of every term in each of some documents."""
        held = slice(self.first[start], self.first[stop])
        row = np.repeat(np.arange(stop - start), np.diff(self.first[start:stop + 1]))
        out = np.zeros((stop - start, self.width))
        out[row, self.terms[held]] = term_part(self.tf[held], self.lengths[start:stop][row])
        return out


class Best:
    """The k highest scores of each item so far, equal ones by ascending document id."""

    def __init__(self, weights: np.ndarray, k: int):
        self.weights, self.k = weights, k  # items by terms; all sums are whole numbers below 2**53, exact as floats
        self.scores = np.zeros((len(weights), k))
        self.ids = np.full((len(weights), k), np.iinfo(np.int64).max)

    def search(self, tree: DocumentTree) -> None:
        todo = [(tree.root, np.arange(len(self.weights)))]
        while todo:
            node, items = todo.pop()
            if not node.children:
                self._rank(tree, node, items)
                continue
            most = np.array([child.most for child in node.children])
            least = np.array([child.least for child in node.children])[:, None]
            bounds = self.weights[items] @ term_part(most, least).T.astype(float)
            # The child with the highest bounds comes last and so is searched first.
            for child in np.argsort(bounds.sum(0)):
                todo.append((node.children[child], items[bounds[:, child] >= np.maximum(self.scores[items, -1], 1)]))
            todo = [(node, items) for node, items in todo if len(items)]

    def _rank(self, tree: DocumentTree, node: Node, items: np.ndarray) -> None:
        bounds = self.weights[items] @ term_part(node.most, node.least).astype(float)
        items = items[bounds >= np.maximum(self.scores[items, -1], 1)]
        for start in range(node.start, node.stop, LEAF_DOCUMENTS):
            stop = min(node.stop, start + LEAF_DOCUMENTS)
            scores = self.weights[items] @ tree.parts(start, stop).T
            better = (scores >= np.maximum(self.scores[items, -1:], 1)).any(1)
            if not better.any():
                continue
            at, scores = items[better], np.hstack([self.scores[items[better]], scores[better]])
            ids = np.hstack([self.ids[at], np.broadcast_to(tree.ids[start:stop], (len(at), stop - start))])
            ids = np.where(scores > 0, ids, np.iinfo(np.int64).max)
            order = np.lexsort((ids, -scores))[:, :self.k]
            self.scores[at], self.ids[at] = (np.take_along_axis(x, order, 1) for x in (scores, ids))


def _item_terms(items: DataFrame) -> DataFrame:
    """item_id and the distinct hashes of its terms; rows that share an item_id are one item."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first = term_hashes(batch.column("text"))
            terms = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view("i8")))
            yield pa.record_batch({"item_id": batch.column("item_id"), "terms": terms})

    kind = items.schema["item_id"].dataType.simpleString()
    split = items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, terms array<long>")
    return split.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n (all terms of the text) and, for the terms in ``vocabulary``, their numbers and counts as bytes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                hashes, first = term_hashes(piece.column("text"))
                number = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[number] == hashes
                text_of = np.repeat(np.arange(len(piece)), np.diff(first))[known]
                keys, tf = np.unique(text_of * len(vocabulary) + number[known], return_counts=True)
                cuts = np.searchsorted(keys, np.arange(len(piece) + 1) * len(vocabulary)) * 4
                columns = [
                    pa.Array.from_buffers(pa.large_binary(), len(piece), [
                        None, pa.py_buffer(cuts), pa.py_buffer(values.astype("<u4"))]).cast(pa.binary())
                    for values in (keys % len(vocabulary), tf)]
                yield pa.record_batch(
                    [piece.column("doc_id"), pa.array(np.diff(first), pa.int64()), *columns], ["doc_id", "n", "terms", "tf"])

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return kept.mapInArrow(run, "doc_id long, n long, terms binary, tf binary")


def _documents_holding(vectors: DataFrame, width: int) -> np.ndarray:
    """For each term number, how many documents hold it; tasks send one number for each term."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(gather(pa.table(batch), "terms", "<u4"), minlength=width)
        held = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(held), "documents": pa.array(total[held])})

    sums = vectors.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    out = np.zeros(width, np.int64)
    table = sums.toArrow()
    out[table.column("term").to_numpy()] = table.column("documents").to_numpy()
    return out


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` documents with the highest scores for each item.

    ``items`` has item_id and text. Each distinct term of an item adds its weight, the
    higher the fewer documents hold it, times a part that grows with its count in the
    document towards 1 and shrinks with the document's length. Documents without a common
    term aren't returned; equal scores go by ascending doc_id. Items are searched for in
    blocks of about ``block_items``, each against all documents, so the terms that
    tasks look up stay few.

    A null text has no terms. Rows that share an item_id are one item, with the terms of
    all; null counts as an id. Documents that share a doc_id rank each on their own;
    those without one count in the statistics but are never returned.
    """
    wanted = settle(_item_terms(items))
    blocks = max(1, -(-wanted.count() // block_items))
    kind = items.schema["item_id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        held = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if len(held):
            part = _search_block(docs, held, kind, k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return found


def _search_block(docs: DataFrame, items: pa.Table, kind: str, k: int) -> DataFrame:
    terms = items.column("terms").combine_chunks()
    hashes = terms.flatten().to_numpy().view("u8")
    item_of = np.repeat(np.arange(len(items)), terms.value_lengths().to_numpy())
    vocabulary = np.unique(hashes)
    vectors = settle(_vectors(docs, vocabulary))
    documents, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = _documents_holding(vectors, len(vocabulary))
    # Terms are numbered anew, the most frequent first.
    number = np.empty(len(vocabulary), np.int64)
    number[np.argsort(-holding, kind="stable")] = np.arange(len(vocabulary))
    weights = np.zeros((len(items), len(vocabulary)))
    at = np.searchsorted(vocabulary, hashes)
    weights[item_of, number[at]] = [term_weight(documents, n) for n in holding[at].tolist()]
    item_ids = items.column("item_id").combine_chunks()
    sent = docs.sparkSession.sparkContext.broadcast((number, weights, item_ids))

    def tree_of(batch: pa.RecordBatch) -> DocumentTree:
        number = sent.value[0]
        table = pa.table(batch)
        terms, tf = number[gather(table, "terms", "<u4")], gather(table, "tf", "<u4").astype(np.int64)
        counts = np.array([len(x) // 4 for x in table.column("terms").to_pylist()], np.int64)
        order = np.lexsort((terms, np.repeat(np.arange(len(counts)), counts)))
        lengths = length_factor(table.column("n").to_numpy(), documents, all_terms)
        first = np.concatenate([[0], np.cumsum(counts)])
        return DocumentTree(table.column("doc_id").to_numpy(), lengths, first, terms[order], tf[order], len(number))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, weights, item_ids = sent.value
        best = Best(weights, k)
        for batch in batches:
            for start in range(0, len(batch), TREE_DOCUMENTS):
                best.search(tree_of(batch.slice(start, TREE_DOCUMENTS)))
        item, place = np.nonzero(best.scores)
        yield pa.record_batch({
            "item_id": item_ids.take(pa.array(item)), "doc_id": pa.array(best.ids[item, place]),
            "score": pa.array(best.scores[item, place].astype(np.int64))})

    searched = vectors.where("doc_id IS NOT NULL AND octet_length(terms) > 0")
    found = searched.mapInArrow(run, f"item_id {kind}, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
