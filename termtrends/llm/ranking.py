"""Ranked lexical search: the best documents of a collection for each of many queries, exactly.

Terms are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z in lower
case. A document's score is the sum, over the terms of the query with repeats, of
``w * ((1000000000 * tf) div (1000 * tf + 12 * m))``: ``w`` falls with the number of documents
that hold the term, ``tf`` counts it in the document, and ``m`` grows with the length of the
document. All but the logarithm in ``w`` is 64-bit integer arithmetic, so scores do not depend
on the order of the work.

1. Every text is read once and stored as the counts of its terms that some query uses.
2. Each task turns stored documents into an index of bounded size. The posting list of a term is
   clustered by the similarity of its documents; each cluster is a block whose summary holds, for
   every term, the largest share that any of its documents gets from it.
3. A query walks the lists of its terms from the rarest on. A document counts at its first term
   in that order, so a block's bound needs only the terms from there on. Blocks are opened from
   the highest bound down; one is skipped only if its bound is below the score that the last of
   the ``k`` best so far has.
4. The best of every task are ranked together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrends.llm.frames import NO_ID, stored
from termtrends.llm.wordscan import slices
from termtrends.session import ship_package

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
_PIECE_BYTES = 1 << 20
#: Queries are worked on in blocks of about so many characters, postings in indexes of so many.
QUERY_CHARS = 1 << 20
INDEX_POSTINGS = 1 << 20
#: Documents of a block on average, the most blocks of a posting list, and dimensions of similarity.
_BLOCK, _MOST_BLOCKS, _DIMENSIONS = 32, 64, 16


def count_terms(raw: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text; long texts are read in pieces."""
    raw, at, counts = raw.lower(), 0, Counter()
    while at < len(raw):
        gap = _GAP.search(raw, at + _PIECE_BYTES)
        end = gap.start() if gap else len(raw)
        counts.update(_TERM.findall(raw, at, end))
        at = end
    return counts


def _read_documents(vocabulary: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1)):
                sizes, terms, times = [], [], []
                for raw in batch.column(1).slice(low, high - low).cast(pa.binary()).to_pylist():
                    counts = count_terms(raw or b"")
                    sizes.append(counts.total())
                    known = counts.keys() & vocabulary.keys()
                    terms.append([vocabulary[t] for t in known])
                    times.append([counts[t] for t in known])
                columns = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), *columns], names=["key", "size", "terms", "times"])

    return run


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``first[i] ... first[i] + counts[i] - 1`` of all i, one after the other."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


class Queries:
    """Queries as term numbers, the rarest term first, and the terms each one shares a query with."""

    def __init__(self, counts: list[Counter], order: dict[bytes, int]):
        self.terms, self.times = [], []
        together: dict[int, set[int]] = {}
        for query in counts:
            terms = sorted((order[t], n) for t, n in query.items())
            self.terms.append(np.array([t for t, _ in terms], np.int64))
            self.times.append(np.array([n for _, n in terms], np.int64))
            for i, (term, _) in enumerate(terms):
                together.setdefault(term, set()).update(t for t, _ in terms[i:])
        self.later = {term: np.array(sorted(others)) for term, others in together.items()}
        self.size = len(order)


class Index:
    """Posting lists of some documents, in blocks of similar documents with their summaries."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, terms: np.ndarray, shares: np.ndarray, queries: Queries):
        self.keys, self.terms, self.shares, self.queries = keys, terms, shares, queries
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        owner = np.repeat(np.arange(len(keys)), counts)
        directions = np.random.default_rng(7).standard_normal((queries.size, _DIMENSIONS))
        place = np.stack([np.bincount(owner, shares * d[terms], len(keys)) for d in directions.T], axis=1)
        place /= np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-9)
        postings = np.argsort(terms, kind="stable")
        bounds = np.searchsorted(terms[postings], np.arange(queries.size + 1))
        self.slot = np.full(queries.size, -1)
        self.lists = {t: self._blocks(t, owner, postings[bounds[t] : bounds[t + 1]], place) for t in np.flatnonzero(np.diff(bounds)).tolist()}

    def _blocks(self, term: int, owner: np.ndarray, postings: np.ndarray, place: np.ndarray):
        """Documents of a posting list by block, the bounds of the blocks, and their summaries."""
        docs = owner[postings]
        leaders = docs[:: max(_BLOCK, -(-len(docs) // _MOST_BLOCKS))]
        block = np.argmax(place[docs] @ place[leaders].T, axis=1)
        order = np.argsort(block, kind="stable")
        docs, postings = docs[order], postings[order]
        first = np.flatnonzero(np.diff(block[order], prepend=-1))
        block = np.repeat(np.arange(len(first)), np.diff(first, append=len(docs)))
        later = self.queries.later[term]
        self.slot[later] = np.arange(len(later))
        rest = self.ends[docs] - postings
        entries = _spread(postings, rest)
        slot = self.slot[self.terms[entries]]
        used = slot >= 0
        summary = np.zeros(len(first) * len(later), np.int64)
        np.maximum.at(summary, np.repeat(block, rest)[used] * len(later) + slot[used], self.shares[entries[used]])
        self.slot[later] = -1
        return docs, np.append(first, len(docs)), summary.reshape(len(first), len(later))

    def search(self, number: int, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of ``best`` and this index: scores and keys, the best first."""
        terms, times = self.queries.terms[number], self.queries.times[number]
        weight = np.zeros(self.queries.size, np.int64)
        weight[terms] = times
        seen = np.zeros(len(self.keys), bool)
        for at, term in enumerate(terms.tolist()):
            if term not in self.lists:
                continue
            docs, edges, summary = self.lists[term]
            bound = summary[:, np.searchsorted(self.queries.later[term], terms[at:])] @ times[at:]
            order, low, step = np.argsort(-bound), 0, 1
            while low < len(order):
                least = best[0][-1] if len(best[0]) == k else 1
                opened = order[low : low + step]
                opened = opened[bound[opened] >= least]
                if not len(opened):
                    break
                found = docs[_spread(edges[opened], edges[opened + 1] - edges[opened])]
                found = found[~seen[found]]
                seen[found] = True
                best = self._better(found, weight, best, k)
                low, step = low + step, 2 * step
        return best

    def _better(self, docs: np.ndarray, weight: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int):
        if not len(docs):
            return best
        counts = self.ends[docs] - self.starts[docs]
        entries = _spread(self.starts[docs], counts)
        scores = np.add.reduceat(self.shares[entries] * weight[self.terms[entries]], np.cumsum(counts) - counts)
        scores, keys = np.append(best[0], scores), np.append(best[1], self.keys[docs])
        order = np.lexsort((keys, -scores))[:k]
        order = order[scores[order] > 0]
        return scores[order], keys[order]


def _search_documents(queries: Queries, weights: np.ndarray, rank: np.ndarray, documents: int, total: int, k: int):
    """Index the documents of a task part by part and keep the best for every query."""

    def index(batches: list[pa.RecordBatch]) -> Index:
        rows = pa.Table.from_batches(batches).combine_chunks()
        lists = rows["terms"].combine_chunks()
        counts = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        terms = rank[lists.flatten().to_numpy()]
        times = rows["times"].combine_chunks().flatten().to_numpy()
        owner = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((terms, owner))
        terms, times = terms[order], times[order]
        length = 75 + 25 * rows["size"].to_numpy() * documents // total
        shares = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[owner]))
        return Index(rows["key"].to_numpy(), counts, terms, shares, queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best, waiting, postings = [(none, none)] * len(queries.terms), [], 0

        def add(best):
            made = index(waiting)
            return [made.search(i, found, k) for i, found in enumerate(best)]

        for batch in batches:
            if not len(batch):
                continue
            waiting.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= INDEX_POSTINGS:
                best, waiting, postings = add(best), [], 0
        if waiting:
            best = add(best)
        number = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        found = [np.concatenate([b[i] for b in best] or [none]) for i in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (number, *found)], names=["query", "key", "score"])

    return run


def _rank_block(texts: DataFrame, block: pa.Table, k: int) -> DataFrame:
    """The best documents for a bounded number of queries."""
    counts = [count_terms(raw or b"") for raw in block.column(1).cast(pa.binary()).to_pylist()]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    read = stored(texts.mapInArrow(_read_documents(vocabulary), "key long, size long, terms array<int>, times array<long>"), "term-counts")
    documents, total = read.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in read.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term of the queries
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    by_weight = np.argsort(-weights, kind="stable")
    rank = np.empty(len(weights), np.int64)
    rank[by_weight] = np.arange(len(weights))
    queries = Queries(counts, {term: int(rank[i]) for term, i in vocabulary.items()})
    search = _search_documents(queries, weights[by_weight], rank, documents, total, k)
    found = read.where(F.size("terms") > 0).select("key", "size", "terms", "times").mapInArrow(search, "query long, key long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = texts.sparkSession.createDataFrame(block.select([0]).append_column("query", pa.array(np.arange(len(block)))))
    return best.join(names, "query").drop("query")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``(query id, rank, document id, score)`` of the ``k`` best documents for each query.

    Ranks start at 1; equal scores are ordered by ascending document id. Only scores above 0
    count, so a query may have fewer than ``k`` rows, and one without a term has none. Null
    texts have no terms; a null document id sorts before all others. Repeated rows of ``docs``
    are documents of their own. Equal rows of ``queries`` are one query; queries that share an
    id but not the text are ranked one by one.

    Queries may be of any number: they are worked on in blocks of bounded size, each of which
    reads the documents again.
    """
    ship_package(docs.sparkSession)
    asked = stored(queries.select(F.col(query_id_col).alias("query_id"), F.coalesce(F.col(query_text_col), F.lit("")).alias("text")).distinct(), "queries")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("key"), F.col(text_col).cast("string").alias("text"))
    blocks = (asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // QUERY_CHARS) + 1
    part = F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks))
    ranked = None
    for number in range(blocks):
        found = _rank_block(texts, asked.where(part == number).toArrow(), k)
        ranked = found if ranked is None else ranked.unionByName(found)
    return ranked.select(
        F.col("query_id").alias(query_id_col), "rank", F.when(F.col("key") != NO_ID, F.col("key")).alias(id_col), "score"
    )
