"""Removal of word passages that already occur earlier in a collection.

A passage of ``min_words`` words is a copy if it also stands earlier (in a document of
smaller id, or further up in the same one). Equal hashes decide that; no longest match is
sought. Copies that continue one source are joined into *factors*, the duplicate spans, so
a long copy is split where the earliest source of its passages changes.

1. Every document is cut into overlapping reference blocks. All passages of ``min_words``
   words that share their smallest 5-word hash, the anchor, start in one block, so equal
   passages always lie in blocks with equal anchors.
2. Blocks are indexed by anchor. A block equal to an earlier one is a copy as a whole.
3. Where one anchor has differing blocks, copied text begins or ends inside them. Only
   these factor boundaries are then indexed passage by passage.
4. Per document, copied passages that continue one source are joined into factors.

Blocks and passages that are equal within a slice of a task's input are resolved there, so
a passage that a third of all documents share sends one row per slice to its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrends.llm import wordscan
from termtrends.llm.frames import NO_ID, fresh_name, keyed_texts, map_texts, stored
from termtrends.session import ship_package

_ANCHOR_WORDS = 5
_OPEN, _COPY, _SPLIT = 0, 1, 2
_INDEX_SCHEMA = (
    "shard long, content long, key long, version long, start int, passages int,"
    " state tinyint, source_key long, source_start int"
)


def _anchored_blocks(hashes: np.ndarray, text: np.ndarray, min_words: int):
    """First passage, number of passages, anchor hash and content hash of every block."""
    grams = wordscan.hash_windows(hashes, _ANCHOR_WORDS)
    count = len(hashes) - min_words + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    width = min_words - _ANCHOR_WORDS + 1
    least, at, reach = grams, np.arange(len(grams)), 1
    while reach < width:
        step = min(reach, width - reach)
        later = least[step:] < least[: len(least) - step]
        at = np.where(later, at[step:], at[: len(at) - step])
        least = np.where(later, least[step:], least[: len(least) - step])
        reach += step
    passages = wordscan.hash_windows(hashes, min_words)
    whole = np.flatnonzero(text[:count] == text[min_words - 1 :])
    if not len(whole):
        return whole, whole, least[whole], passages[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (at[whole[1:]] != at[whole[:-1]]) | (text[whole[1:]] != text[whole[:-1]])
    first = np.flatnonzero(new)
    return whole[first], np.diff(np.append(first, len(whole))), least[whole[first]], np.add.reduceat(passages[whole], first)


def _resolve(shard, content, key, version, start, passages) -> pa.RecordBatch:
    """Index rows of one slice, with what the slice alone can tell.

    A row equal to an earlier one becomes a copy at once. If an anchor has differing
    blocks here, one row stands for it in the index and the others go on as boundaries.
    Resolved rows get a shard of their own, which spreads them.
    """
    order = np.lexsort((start, version, key, content, shard))
    shard, content, key, version, start, passages = (x[order] for x in (shard, content, key, version, start, passages))
    rows = len(order)
    state = np.zeros(rows, np.int8)
    source_key, source_start = np.zeros(rows, np.int64), np.zeros(rows, np.int32)
    if rows:
        new_shard = np.ones(rows, bool)
        new_shard[1:] = shard[1:] != shard[:-1]
        new = new_shard.copy()
        new[1:] |= content[1:] != content[:-1]
        head = np.maximum.accumulate(np.where(new, np.arange(rows), 0))
        same = (key == key[head]) & (version == version[head]) & (start == start[head])
        state[~same] = _COPY
        source_key, source_start = key[head], start[head]
        group = np.cumsum(new_shard) - 1
        several = (np.bincount(group, weights=new) > 1)[group]
        state[several & same] = _SPLIT
        spread = (several & ~(new_shard[head] & same)) | (state == _COPY)
        shard = np.where(spread, wordscan.mix(content ^ (np.arange(rows).astype(np.uint64) << np.uint64(20)) ^ key.view(np.uint64)), shard)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(shard.view(np.int64)),
            pa.array(content.view(np.int64)),
            pa.array(key),
            pa.array(version),
            pa.array(start.astype(np.int32)),
            pa.array(passages.astype(np.int32)),
            pa.array(state),
            pa.array(source_key),
            pa.array(source_start.astype(np.int32)),
        ],
        names=["shard", "content", "key", "version", "start", "passages", "state", "source_key", "source_start"],
    )


def _sliced(batch: pa.RecordBatch):
    """Slices of a batch with the words of their texts and each text's first word."""
    texts = batch.column("text")
    for low, high in wordscan.slices(texts):
        data, offsets = wordscan.buffers(texts.slice(low, high - low))
        words = wordscan.find_words(data, offsets)
        yield batch.slice(low, high - low), data, words, np.searchsorted(words.text, np.arange(high - low + 1))


def _index_blocks(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, words, first in _sliced(batch):
                start, passages, anchor, content = _anchored_blocks(words.hash, words.text, min_words)
                key, version = (rows.column(c).to_numpy() for c in ("key", "version"))
                text = words.text[start]
                yield _resolve(anchor, content, key[text], version[text], start - first[text], passages)

    return run


def _index_boundaries(min_words: int):
    """Index the single passages of the blocks listed for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, words, first in _sliced(batch):
                blocks = rows.column("blocks")
                counts = np.diff(blocks.offsets.to_numpy())
                listed = blocks.flatten()
                text = np.repeat(np.arange(len(rows)), counts)
                begin, size = (listed.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                row = np.repeat(np.arange(len(begin)), size)
                step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                start = begin[row] + step
                text = text[row]
                hashes = wordscan.hash_windows(words.hash, min_words)[first[text] + start]
                second = wordscan.hash_windows(wordscan.mix(words.hash), min_words)[first[text] + start]
                key, version = (rows.column(c).to_numpy() for c in ("key", "version"))
                yield _resolve(hashes, second, key[text], version[text], start, np.ones(len(start), np.int64))

    return run


def _judge(index: DataFrame) -> DataFrame:
    """Tell copies (with their source) and boundaries from text that occurs once."""
    shard = Window.partitionBy("shard")
    equal = Window.partitionBy("shard", "content").orderBy("key", "version", "start")
    split = (F.min("content").over(shard) != F.max("content").over(shard)) | (F.max("state").over(shard) == _SPLIT)
    source = F.first(F.struct("key", "start")).over(equal)
    judged = index.withColumns({"split": split, "earlier": F.rank().over(equal) > 1, "source": source})
    copy = F.col("state") == _COPY
    return judged.where(copy | F.col("earlier") | F.col("split")).select(
        "key",
        "version",
        "start",
        "passages",
        (copy | F.col("earlier")).alias("copied"),
        F.when(copy, F.col("source_key")).otherwise(F.col("source.key")).alias("source_key"),
        F.when(copy, F.col("source_start")).otherwise(F.col("source.start")).alias("source_start"),
    )


def _copied_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Per document, the list of its copied passages: start, number, source."""
    index = texts.mapInArrow(_index_blocks(min_words), _INDEX_SCHEMA)
    judged = stored(_judge(index), "reference-blocks")
    boundaries = (
        judged.where(~F.col("copied")).groupBy("key", "version").agg(F.collect_set(F.struct("start", "passages")).alias("blocks"))
    )
    split_texts = texts.join(boundaries, ["key", "version"])
    passages = _judge(split_texts.mapInArrow(_index_boundaries(min_words), _INDEX_SCHEMA))
    found = judged.where("copied").unionByName(passages.where("copied"))
    return found.groupBy("key", "version").agg(
        F.sort_array(F.collect_set(F.struct("start", "passages", "source_key", "source_start"))).alias("copies")
    )


def _factors(copies: pa.Array, text_of: np.ndarray, min_words: int):
    """Join copied passages that continue one source: text, start, words, source, its start."""
    begin, passages, source, source_start = (copies.field(i).to_numpy().astype(np.int64) for i in range(4))
    if not len(begin):
        return (begin,) * 5
    follows = np.zeros(len(begin), bool)
    follows[1:] = (
        (text_of[1:] == text_of[:-1])
        & (begin[1:] == begin[:-1] + passages[:-1])
        & (source[1:] == source[:-1])
        & (begin[1:] - source_start[1:] == begin[:-1] - source_start[:-1])
    )
    head = np.flatnonzero(~follows)
    last = np.append(head[1:], len(begin)) - 1
    return text_of[head], begin[head], begin[last] + passages[last] - begin[head] + min_words - 1, source[head], source_start[head]


def _cut(raw: bytes, bounds: tuple[int, int], starts: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without its removed words; a run of them goes with the white space after it."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
    at, parts = bounds[0], []
    for low, high in edges.reshape(-1, 2).tolist():
        parts.append(raw[at : starts[low]])
        at = int(starts[high]) if high < len(starts) else bounds[1]
    return b"".join([*parts, raw[at : bounds[1]]])


_FACTOR = pa.struct([("start", pa.int32()), ("words", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())])


def _parse(min_words: int, lists_at: int):
    """Split texts into factors and the text that stays."""

    def work(rows: pa.RecordBatch, texts: pa.Array) -> list:
        data, offsets = wordscan.buffers(texts)
        words = wordscan.find_words(data, offsets, hashed=False)
        first = np.searchsorted(words.text, np.arange(len(rows) + 1))
        lists = rows.column(lists_at)
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        text, start, size, source, source_start = _factors(lists.flatten(), np.repeat(np.arange(len(rows)), counts), min_words)
        gone = wordscan.covered(len(words.start), first[text] + start, first[text] + start + size)
        raw, kept = data.tobytes(), texts.to_pylist()
        removed = np.add.reduceat(np.append(gone, False).astype(np.int64), first[:-1]) * (np.diff(first) > 0)
        for i in np.flatnonzero(removed).tolist():
            span = slice(first[i], first[i + 1])
            kept[i] = _cut(raw, (int(offsets[i]), int(offsets[i + 1])), words.start[span], gone[span]).decode()
        bounds = np.searchsorted(text, np.arange(len(rows) + 1)).astype(np.int32)
        parts = [start.astype(np.int32), size.astype(np.int32), source, source_start.astype(np.int32)]
        factors = pa.StructArray.from_arrays([pa.array(x) for x in parts], fields=list(_FACTOR))
        return [
            pa.array(kept, pa.string()),
            pa.array(np.diff(first).astype(np.int64)),
            pa.array(removed),
            pa.ListArray.from_arrays(pa.array(bounds), factors),
        ]

    return work


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """``docs`` without the words of passages that also start earlier in the collection.

    Words are runs of characters other than ASCII white space. A passage is ``min_words``
    consecutive words of one document; every word of a passage that also starts in a
    document of smaller id, or earlier in the same one, is removed. Passages are judged on
    the input, so the first occurrence always stays.

    Returns the columns of ``docs``, with what is left in ``text_col``, and

    * ``n_words`` and ``n_removed``: words before, and words removed;
    * ``factors``: the duplicate spans (first word, number of words, id of the source
      document, its first word).

    White space between kept words stays as it was. A null text stays null and has no
    words; a null id sorts before all others. Rows equal in id and text are one document
    and get the same result. Documents that share an id are ordered by a hash of the text.
    """
    if min_words < _ANCHOR_WORDS:
        raise ValueError(f"min_words must be {_ANCHOR_WORDS} or more")
    ship_package(docs.sparkSession)
    copies = _copied_passages(keyed_texts(docs, id_col, text_col), min_words)
    key, version, lists = (fresh_name(docs, c) for c in ("key", "version", "copies"))
    names = dict(zip(copies.columns, (key, version, lists)))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumns({key: F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), version: F.xxhash64(text)})
    rows = rows.join(copies.withColumnsRenamed(names), [key, version], "left").select(*rows.columns, lists)
    at = rows.columns.index(lists)
    parsed = map_texts(
        rows,
        text_col,
        lambda: _parse(min_words, at),
        "kept string, n_words long, n_removed long,"
        " factors array<struct<start: int, words: int, source: long, source_start: int>>",
    )
    kept, *added = parsed.columns[len(rows.columns) :]
    return parsed.select(*(F.col(kept).alias(c) if c == text_col else F.col(c) for c in docs.columns), *added)
