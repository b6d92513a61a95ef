"""Collocations: phrases whose words stand together more often than their parts suggest.

A suffix is the run of words from one word on, up to the longest phrase or the end of its piece
of text. Sorting all suffixes puts equal phrases side by side, and the size of such a partition
is the phrase's count.

1. Each task joins equal suffixes of a slice of text and sends them on by their two leading
   words, so all suffixes that begin with a phrase meet in one place. A frequent pair sends one
   line for each different continuation in a slice, not one for each occurrence.
2. There, a multikey three-way quicksort moves pointers to the suffixes: partitions are split
   into smaller, equal and larger at one word, and only the equal one goes on to the next word.
   Partitions that hold too few occurrences are abandoned unsorted.
3. The counts that are left are joined to score every phrase against its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrends.llm import wordscan
from termtrends.llm.frames import stored
from termtrends.session import ship_package

#: Bytes that end a piece of text, and all bytes between words.
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _PIECE_END.copy()
_BETWEEN[[0x20, 0x09]] = True
_SLICE_BYTES = 1 << 24
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _suffixes(texts: pa.Array, max_words: int):
    """Words of texts and the suffix at each: bytes, word lengths, vocabulary, codes by depth.

    Codes start at 1; after the end of a piece they are 0.
    """
    data, offsets = wordscan.buffers(texts)
    data = wordscan.lower_ascii(data)
    words = wordscan.find_words(data, offsets, _BETWEEN, hashed=False)
    ended = np.cumsum(_PIECE_END[data], dtype=np.int64)
    follows = np.zeros(len(words.start), bool)
    follows[:-1] = (words.text[1:] == words.text[:-1]) & (ended[words.start[1:]] == ended[words.end[:-1] - 1])
    letters, size = data[~_BETWEEN[data]], words.end - words.start
    bounds = np.append(0, np.cumsum(size))
    spans = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    encoded = spans.dictionary_encode()
    codes = np.zeros((max_words, len(size)), np.int64)
    codes[0] = encoded.indices.to_numpy() + 1
    for depth in range(1, max_words):
        codes[depth, :-1] = np.where(follows[:-1], codes[depth - 1, 1:], 0)
    return letters, size, encoded.dictionary, codes


def _distinct(codes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A pointer to one of each group of equal suffixes, and the size of the group."""
    key, values = codes[0], words + 1
    for column in codes[1:]:
        if int(key.max(initial=0) + 1) * values >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
        key = key * values + column
    _, first, times = np.unique(key, return_index=True, return_counts=True)
    return first, times


def _lines(letters: np.ndarray, size: np.ndarray, first: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``first`` as lines of single-spaced words, and the length of each line."""
    start = np.cumsum(size + 1) - size - 1
    spaced = np.full(int((size + 1).sum()), 0x20, np.uint8)
    spaced[np.arange(len(letters)) + np.repeat(np.arange(len(size)), size)] = letters
    begin = start[first]
    length = start[first + words - 1] + size[first + words - 1] + 1 - begin
    last = np.cumsum(length)
    lines = spaced[np.arange(last[-1] if len(last) else 0) + np.repeat(begin - last + length, length)]
    lines[last - 1] = 0x0A
    return lines, length


def _send_suffixes(max_words: int, routes: int):
    """Different suffixes of each slice of text, with their counts, by language and leading words."""

    def rows(label: str, texts: pa.Array) -> pa.RecordBatch:
        letters, size, vocabulary, codes = _suffixes(texts, max_words)
        data, bounds = wordscan.buffers(vocabulary)
        names = np.append(np.uint64(0), wordscan.hash_spans(data, bounds[:-1], bounds[1:]))
        phrases, times = _distinct(codes, len(vocabulary))
        phrases, times = phrases[codes[1, phrases] > 0], times[codes[1, phrases] > 0]
        singles, single_times = _distinct(codes[:1], len(vocabulary))
        first, times = np.append(phrases, singles), np.append(times, single_times)
        words = np.append((codes[:, phrases] > 0).sum(axis=0), np.ones(len(singles), np.int64))
        second = np.where(words > 1, codes[1, first], 0)
        route = (wordscan.mix(names[codes[0, first]] * _ODD + names[second]) % np.uint64(routes)).astype(np.int32)
        order = np.argsort(route, kind="stable")
        route, first, times, words = route[order], first[order], times[order], words[order]
        lines, length = _lines(letters, size, first, words)
        edges = np.append(np.flatnonzero(np.diff(route, prepend=-1)), len(route))
        at = np.append(0, np.cumsum(length))[edges]
        blocks = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(at), pa.py_buffer(lines)])
        counts = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(times, pa.int32()))
        columns = [pa.array([label] * len(blocks), pa.string()), pa.array(route[edges[:-1]]), blocks.cast(pa.binary()), counts]
        return pa.RecordBatch.from_arrays(columns, names=["label", "route", "suffixes", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in wordscan.slices(batch.column("text"), _SLICE_BYTES):
                part = batch.slice(low, high - low)
                for label in pc.unique(part.column("label")).to_pylist():
                    yield rows(label, part.filter(pc.equal(part.column("label"), label)).column("text"))

    return run


def frequent_phrases(codes: np.ndarray, times: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A pointer, the number of words and the count of each phrase with ``least`` occurrences.

    ``codes`` holds one column for each suffix, 0 after its end, and ``times`` how often it
    occurs. A multikey quicksort that splits all partitions at once. The count of a single word
    is that of the suffixes which end after it; a longer phrase counts all that begin with it.
    """
    deepest = len(codes)
    pointer, size = np.arange(codes.shape[1]), np.array([codes.shape[1]])
    depth, words = np.zeros(1, np.int64), np.zeros(1, np.int64)
    rng, found = np.random.default_rng(0), []
    while len(pointer):
        start = np.cumsum(size) - size
        total = np.add.reduceat(times[pointer], start)
        told = (total >= least) & (words > 0)
        found.append((pointer[start[told]], words[told], total[told]))
        kept = (total >= least) & (depth < deepest)
        pointer, size, depth = pointer[np.repeat(kept, size)], size[kept], depth[kept]
        if not len(size):
            break
        start = np.cumsum(size) - size
        part = np.repeat(np.arange(len(size)), size)
        pivot = codes[depth, pointer[start + (rng.random(len(size)) * size).astype(np.int64)]]
        word, middle = codes[depth[part], pointer], pivot[part]
        sides = [np.flatnonzero(word < middle), np.flatnonzero(word == middle), np.flatnonzero(word > middle)]
        sizes = np.stack([np.bincount(part[side], minlength=len(size)) for side in sides], axis=1)
        begin = np.cumsum(sizes).reshape(sizes.shape) - sizes
        moved = np.empty_like(pointer)
        for i, side in enumerate(sides):
            shift = begin[:, i] - np.cumsum(sizes[:, i]) + sizes[:, i]
            moved[np.arange(len(side)) + shift[part[side]]] = pointer[side]
        ended = pivot == 0
        equal_words = np.where(ended, depth == 1, np.where(depth > 0, depth + 1, 0)).astype(np.int64)
        none = np.zeros(len(size), np.int64)
        words = np.stack([none, equal_words, none], axis=1).ravel()
        depth = np.stack([depth, np.where(ended, deepest, depth + 1), depth], axis=1).ravel()
        pointer, size = moved, sizes.ravel()
        words, depth, size = words[size > 0], depth[size > 0], size[size > 0]
    return tuple(np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(3))


def _count_phrases(max_words: int, least: int):
    """Frequent phrases of one route; a row without a phrase holds the number of its words."""

    def run(table: pa.Table) -> pa.Table:
        _, _, vocabulary, codes = _suffixes(table["suffixes"].combine_chunks(), max_words)
        times = table["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        first = np.ones(codes.shape[1], bool)
        first[1:] = codes[1, :-1] == 0
        codes = codes[:, first]
        pointer, words, total = frequent_phrases(codes, times, least)
        phrases, counts = [pa.array([None], pa.string())], [np.array([times[codes[1] == 0].sum()])]
        for n in range(1, max_words + 1):
            chosen = pointer[words == n]
            parts = [vocabulary.take(pa.array(codes[i, chosen] - 1)).cast(pa.large_string()) for i in range(n)]
            phrases.append(pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string()))
            counts.append(total[words == n])
        size = np.repeat(np.arange(max_words + 1), [len(c) for c in counts]).astype(np.int32)
        label = pa.array([table["label"][0].as_py()] * len(size), pa.string())
        return pa.table([label, pa.concat_arrays(phrases), pa.array(size), pa.array(np.concatenate(counts))], ["label", "phrase", "words", "times"])

    return run


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10) -> DataFrame:
    """``(label, phrase, words, times)`` of all words and phrases with ``min_count`` occurrences.

    Rows without a phrase add up to the number of words of their language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    routes = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("label"), F.col(text_col).alias("text")).where("text <> ''")
    sent = texts.mapInArrow(_send_suffixes(max_words, routes), "label string, route int, suffixes binary, times array<int>")
    return sent.groupBy("label", "route").applyInArrow(_count_phrases(max_words, min_count), "label string, phrase string, words int, times long")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10,
                 top: int = 2000, absorbed_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts have A-Z in lower case and are split into pieces at ``.,;:!?`` and line breaks, pieces
    into words at blanks and tabs. A phrase has 2 to ``max_words`` words of one piece and occurs
    ``a`` times, at least ``min_count``. Cut in two, its parts occur ``l`` and ``r`` times, and its
    score is ``floor(1000000 * a * a / (l * r))`` at the cut where that is lowest (the first of
    equal ones). ``n`` counts the words of the language. A phrase is left out if a longer one
    around it has ``absorbed_percent`` of its occurrences or more. Equal scores are ordered by
    ``a``, then by the phrase.

    Null texts have no words; documents without a language belong to ``und``. Every row counts,
    repeated ones too.
    """
    if max_words < 2:
        raise ValueError("max_words must be 2 or more")
    counts = stored(phrase_counts(docs, text_col, lang_col, max_words, min_count), "phrases")
    phrases = counts.where("words >= 2")
    inner = phrases.where("words >= 3").select(
        "label", "times", F.split("phrase", " ").alias("all"), F.explode(F.expr("sequence(2, words - 1)")).alias("size")
    )
    inner = inner.select("label", "times", F.explode(F.expr("transform(sequence(1, size(all) - size + 1), i -> array_join(slice(all, i, size), ' '))")).alias("phrase"))
    around = inner.groupBy("label", "phrase").agg(F.max("times").alias("longer"))
    free = phrases.join(around, ["label", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("times"))
    )
    cuts = free.select("label", "phrase", F.col("times").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"), "words").select(
        "label", "phrase", "a", "k",
        F.expr("substring_index(phrase, ' ', k)").alias("left_part"), F.expr("substring_index(phrase, ' ', k - words)").alias("right_part"),
    )
    known = counts.where("phrase IS NOT NULL")
    for part, name in ("left_part", "l"), ("right_part", "r"):
        cuts = cuts.join(known.select("label", F.col("phrase").alias(part), F.col("times").alias(name)), ["label", part])
    exact = "(1000000 * CAST(a AS DECIMAL(20, 0)) * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"
    scored = cuts.withColumn("score", F.expr(exact)).groupBy("label", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    sizes = counts.where("phrase IS NULL").groupBy("label").agg(F.sum("times").alias("n"))
    return best.join(sizes, "label").select(F.col("label").alias("lang"), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
