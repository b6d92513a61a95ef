"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

1. A document's set of word shingles becomes a signature of ``CHUNKS * CHUNK_VALUES``
   minimum hashes, cut to 16 bits each. Documents with equal sets form one class.
2. The distance of two signatures is the number of differing values. Signatures within
   ``MAX_DISTANCE`` have, by pigeonhole, a chunk with at most one differing value. Each
   chunk is therefore indexed once for every value left out, and near signatures always
   meet under some key.
3. Pairs that meet are confirmed on their full shingle sets. First every class is compared
   with the class nearest to it among the least of its keys, then with the other least
   ones, then with every remaining class under a common key. Pairs that confirmed links
   already connect are left out of each later step. In the last one, shingles that stand in
   one connected group only bound what a class can share with others, which rules out
   nearly all pairs of a large family of copies before they are formed. A pair is formed
   under the least of its common keys only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.llm import wordscan
from termtrends.llm.frames import fresh_name, map_texts, stored
from termtrends.operators.components import connected_components
from termtrends.session import ship_package

CHUNKS, CHUNK_VALUES = 14, 5
#: Signatures that differ in at most so many values always share a key. For two documents
#: of similarity 0.85 the expected number is 10.5, with a standard deviation of 3.
MAX_DISTANCE = 2 * CHUNKS - 1

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 62, CHUNKS * CHUNK_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(texts: pa.Array, size: int):
    """Distinct shingle hashes of each text, and the bounds of each text's hashes."""
    data, offsets = wordscan.buffers(texts)
    words = wordscan.find_words(wordscan.lower_ascii(data), offsets)
    count = len(texts)
    windows = wordscan.hash_windows(words.hash, size)
    whole = np.flatnonzero(words.text[: len(windows)] == words.text[size - 1 :][: len(windows)])
    hashes, owner = [windows[whole]], [words.text[whole]]
    first, number = np.searchsorted(words.text, np.arange(count)), np.bincount(words.text, minlength=count)
    for short in range(1, size):
        some = np.flatnonzero(number == short)
        if len(some):
            hashes.append(wordscan.hash_windows(words.hash, short)[first[some]] ^ np.uint64(short))
            owner.append(some)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(count + 1))


def _sign(size: int):
    """Number of shingles, a 128-bit print of the set, and the signature."""

    def work(rows: pa.RecordBatch, texts: pa.Array) -> list:
        hashes, bounds = _shingles(texts, size)
        number = np.diff(bounds)
        some = np.flatnonzero(number)
        prints = np.zeros((2, len(texts)), np.uint64)
        signature = np.zeros((len(texts), len(_FACTORS)), np.uint16)
        if len(some):
            starts = bounds[some]
            prints[0, some] = np.add.reduceat(wordscan.mix(hashes), starts)
            prints[1, some] = np.add.reduceat(wordscan.mix(~hashes), starts)
            for i, factor in enumerate(_FACTORS):
                signature[some, i] = wordscan.mix(np.minimum.reduceat(hashes * factor, starts)) >> np.uint64(48)
        return [
            pa.array(number.astype(np.int64)),
            *(pa.array(p.view(np.int64)) for p in prints),
            pa.array([row.tobytes() for row in signature], pa.binary()),
        ]

    return work


def _values(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(len(signatures), -1)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each class: for every chunk, its values with one left out."""
    for batch in batches:
        chunks = _values(batch.column("signature")).reshape(len(batch), CHUNKS, CHUNK_VALUES).astype(np.uint64)
        keys = np.empty((len(batch), CHUNKS, CHUNK_VALUES), np.uint64)
        for out in range(CHUNK_VALUES):
            kept = [i for i in range(CHUNK_VALUES) if i != out]
            packed = sum(chunks[:, :, i] << np.uint64(16 * n) for n, i in enumerate(kept))
            keys[:, :, out] = wordscan.mix(packed ^ wordscan.mix(np.arange(CHUNKS).astype(np.uint64) * np.uint64(CHUNK_VALUES) + np.uint64(out + 1)))
        flat = keys.reshape(len(batch), -1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(list(flat.view(np.int64)), pa.list_(pa.int64()))], names=["node", "keys"]
        )


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distance = (_values(batch.column("signature_a")) != _values(batch.column("signature_b"))).sum(axis=1)
        near = distance <= MAX_DISTANCE
        rows = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(distance.astype(np.int32))], names=["a", "b", "distance"])
        yield rows.filter(pa.array(near))


def _pack(rows: pa.RecordBatch, texts: pa.Array) -> list:
    """Texts as they travel: compressed, with their size."""
    raw = [(t or "").encode() for t in texts.to_pylist()]
    return [pa.array([pa.compress(t, "zstd", asbytes=True) for t in raw], pa.binary()), pa.array([len(t) for t in raw], pa.int64())]


def _unpack(packed: pa.Array, sizes: pa.Array) -> pa.Array:
    raw = [pa.decompress(p, n, "zstd", asbytes=True) if n else b"" for p, n in zip(packed.to_pylist(), sizes.to_pylist())]
    return pa.array(raw, pa.large_binary()).cast(pa.large_string())


def _list_shingles(size: int):
    """The distinct shingles of compressed texts ``(node, component, packed, bytes)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), 256):
                batch = whole.slice(low, 256)
                hashes, bounds = _shingles(_unpack(batch.column("packed"), batch.column("bytes")), size)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("component"), lists], names=["node", "component", "shingles"])

    return run


def _confirm(size: int, percent: int):
    """Keep the pairs whose full shingle sets are similar enough."""

    def texts(batch: pa.RecordBatch, side: str) -> pa.Array:
        return _unpack(batch.column(f"packed_{side}"), batch.column(f"bytes_{side}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), 256):
                batch = whole.slice(low, 256)
                (left, at), (right, to) = (_shingles(texts(batch, side), size) for side in "ab")
                similar = []
                for i in range(len(batch)):
                    a, b = left[at[i] : at[i + 1]], right[to[i] : to[i + 1]]
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    similar.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
                yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return run


def _near(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and signatures allow a link."""
    for side in "ab":
        pairs = pairs.join(
            classes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("signature").alias(f"signature_{side}")), side
        )
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return pairs.where(sizes).select("a", "b", "signature_a", "signature_b").mapInArrow(_distances, "a long, b long, distance int")


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs that no confirmed links connect yet."""
    for side in "ab":
        pairs = pairs.join(labels.select(F.col("node").alias(side), F.col("component").alias(f"c_{side}")), side, "left")
        pairs = pairs.withColumn(f"c_{side}", F.coalesce(f"c_{side}", side))
    return pairs.where("c_a <> c_b").drop("c_a", "c_b")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, min_percent: int = 85
) -> DataFrame:
    """Each row of ``docs`` without its text, with its group of near duplicates.

    Texts are lower-cased (A-Z) and cut at ASCII white space. A document is the set of its
    distinct runs of ``shingle_words`` words, or of the one run it has if it is shorter.
    Two documents are linked if their sets share at least ``min_percent`` of their union.

    Adds ``n_shingles``, ``component_id`` (the least id that links lead to, its own
    included) and ``kept`` (its id is that one). Null texts and texts without words are
    linked with nothing. Rows with the same id are one document, with the links of each of
    its texts. Rows without an id have no group and are kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    signed = map_texts(docs, text_col, lambda: _sign(shingle_words), "n_shingles long, print long, print_2 long, signature binary")
    added = signed.columns[len(docs.columns) :]
    signed = stored(signed.drop(text_col), "signatures")
    sets = signed.select(F.col(id_col).cast("long").alias("id"), *(F.col(c).alias(n) for c, n in zip(added, ("n_shingles", "p", "q", "signature"))))
    sets = sets.where("id IS NOT NULL AND n_shingles > 0")
    prints = ["n_shingles", "p", "q"]
    classes = stored(sets.groupBy(*prints).agg(F.min("id").alias("node"), F.min("signature").alias("signature")), "classes")

    keys = classes.select("node", "signature").mapInArrow(_index, "node long, keys array<long>").select("node", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").drop("last")
    shared = stored(keys.join(hubs, "key"), "shared-keys")

    wanted = shared.select(F.col("node").alias("id")).distinct()
    packed = map_texts(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "text", lambda: _pack, "packed binary, bytes long"
    ).drop("text")
    texts = stored(packed.join(wanted, "id"), "candidate-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(texts.select(*(F.col(c).alias(n) for c, n in (("id", side), ("packed", f"packed_{side}"), ("bytes", f"bytes_{side}")))), side)
        return pairs.mapInArrow(_confirm(shingle_words, min_percent), "a long, b long")

    stars = shared.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    stars = stored(_near(stars, classes, min_percent), "pairs")
    nearest = stars.groupBy("a").agg(F.min(F.struct("distance", "b")).alias("n")).select("a", "n.b")
    same_id = sets.join(classes.select(*prints, "node"), prints).where("id <> node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    links = stored(confirmed(nearest), "links")
    labels = connected_components(links)
    more = stored(confirmed(_apart(stars.select("a", "b"), labels)), "links")
    labels = connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    labelled = shared.select("key", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    open_keys = stored(labelled.join(mixed, "key"), "open-keys")
    members = open_keys.select("node", "component").distinct().join(texts.withColumnRenamed("id", "node"), "node")
    shingles = members.mapInArrow(_list_shingles(shingle_words), "node long, component long, shingles array<long>")
    shingles = shingles.select("node", "component", F.explode("shingles").alias("shingle"))
    several = shingles.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    reach = shingles.join(several, "shingle").groupBy("node").agg(F.countDistinct("shingle").alias("reach"))
    reach = reach.join(classes.select("node", "n_shingles"), "node").where(100 * F.col("reach") >= min_percent * F.col("n_shingles"))
    open_keys = open_keys.join(stored(reach, "reach"), "node")
    node_keys = open_keys.groupBy("node").agg(F.collect_list("key").alias("keys"))
    open_keys = stored(open_keys.join(node_keys, "node"), "open-keys")
    sides = {"node": "{}", "component": "c_{}", "reach": "reach_{}", "n_shingles": "n_{}", "keys": "keys_{}"}
    left, right = (open_keys.select("key", *(F.col(c).alias(name.format(s)) for c, name in sides.items())) for s in "ab")
    most = F.least("reach_a", "reach_b")
    possible = 100 * most >= min_percent * (F.col("n_a") + F.col("n_b") - most)
    first_met = F.array_min(F.array_intersect("keys_a", "keys_b")) == F.col("key")
    rest = left.join(right, "key").where((F.col("c_a") < F.col("c_b")) & possible & first_met).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    rest = rest.join(stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti")
    last = stored(confirmed(rest), "links")
    edges = labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(last).unionByName(same_id)
    labels = connected_components(edges)

    key, component = fresh_name(signed, "node"), fresh_name(docs, "component_id")
    grouped = signed.join(labels.select(F.col("node").alias(key), F.col("component").alias(component)), F.col(id_col).cast("long") == F.col(key), "left")
    grouped = grouped.withColumn(component, F.coalesce(component, F.col(id_col).cast("long")))
    return grouped.select(
        *(c for c in docs.columns if c != text_col),
        added[0],
        component,
        F.coalesce(F.col(component) == F.col(id_col), F.lit(True)).alias(fresh_name(docs, "kept")),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the least id."""
    groups = near_duplicate_groups(docs.select(id_col, text_col), id_col, text_col, **options)
    gone = groups.where(~F.col(groups.columns[-1])).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
