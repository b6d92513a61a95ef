"""Removal of every byte that lies in a long string which occurs more than once.

Unlike a search for earlier passages, all occurrences go, the first one too. Strings are compared
by prefix doubling: each position carries a rank that names the text around it, and a pair of a
rank and the name of the next stretch of text gives the rank for the longer text.

1. Windows of ``min_bytes`` bytes are filed under one position, the least 32-byte name in them.
   Equal windows have equal positions in them, so only these positions, one for some 200 bytes,
   need a rank. Neighbouring windows with one position form a block.
2. Positions whose first name is unique are done: nothing around them repeats. Where all blocks
   of a name are equal, all their windows repeat.
3. Copied text begins or ends in the blocks that are left. Spark groups their positions by rank
   pairs at growing offsets, to the right and to the left, until a position is unique or past
   ``min_bytes``. That bounds how far the text around each is repeated.
4. Only windows within these bounds are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrends.llm import wordscan
from termtrends.llm.frames import NO_ID, fresh_name, map_texts, stored
from termtrends.session import ship_package

_GRAM = 32
_PIECE = 1 << 18
_BYTE_NAMES = np.random.Generator(np.random.PCG64(400)).integers(1, 1 << 63, 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SCHEMA = "key long, version int, at int, first int, windows int, name long, content long, ladder binary"


def _steps(first: int, last: int) -> list[int]:
    """Lengths that grow by a half or a third from ``first`` to ``last``: 32, 48, 64, 96, 128 ..."""
    lengths, size = [first], first
    while size < last:
        lengths += [size * 3 // 2, size * 2]
        size *= 2
    return [n for n in lengths if n < last] + [last]


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return wordscan.mix(left * _ODD + right)


class Names:
    """Names of all strings of a piece of text, from doubled lengths."""

    def __init__(self, data: np.ndarray, longest: int):
        self.by_size = [_BYTE_NAMES[data]]
        while 2 << (len(self.by_size) - 1) <= min(longest, len(data)):
            last, half = self.by_size[-1], 1 << (len(self.by_size) - 1)
            self.by_size.append(_pair(last[:-half], last[half:]))

    def of(self, start: np.ndarray, size: int) -> np.ndarray:
        """Names of the strings of ``size`` bytes at ``start``, of two that may overlap."""
        level = size.bit_length() - 1
        return _pair(self.by_size[level][start], self.by_size[level][start + size - (1 << level)])


def _least(names: np.ndarray, width: int) -> np.ndarray:
    """Place of the first least of every ``width`` names in a row."""
    least, at, reach = names, np.arange(len(names)), 1
    while reach < width:
        step = min(reach, width - reach)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        reach += step
    return at


def _ladder(names: Names, at: np.ndarray, low: np.ndarray, high: np.ndarray, min_bytes: int) -> np.ndarray:
    """One-byte names of the stretches right and left of each position; outside the text, noise.

    They only rule windows out, so a chance match costs time and no result.
    """
    out = []
    noise = wordscan.mix(at.astype(np.uint64) + low.astype(np.uint64) * _ODD)
    for sign, lengths in ((1, _steps(_GRAM, min_bytes)), (-1, [0, *_steps(_GRAM, min_bytes - _GRAM)])):
        for shorter, longer in zip(lengths, lengths[1:]):
            start = at + shorter if sign > 0 else at - longer
            inside = (start >= low) & (start + longer - shorter <= high)
            name = np.where(inside, 0, noise + np.uint64(len(out)))
            name[inside] = names.of(start[inside], longer - shorter)
            out.append((name >> np.uint64(40)).astype(np.uint8))
    return np.stack(out, axis=1)


def _pieces(texts: pa.Array, margin: int):
    """Parts of the joined texts: offset, bytes, bounds of the texts in them, first and last start."""
    data, offsets = wordscan.buffers(texts)
    for low in range(0, len(data), _PIECE):
        begin, end = max(low - margin, 0), min(low + _PIECE + 2 * margin, len(data))
        yield begin, data[begin:end], offsets - begin, low - begin, min(low + _PIECE, len(data)) - begin


def _blocks(min_bytes: int):
    def blocks(texts: pa.Array):
        for begin, data, offsets, low, high in _pieces(texts, min_bytes):
            if len(data) < min_bytes:
                continue
            names = Names(data, min_bytes)
            at = _least(names.by_size[_GRAM.bit_length() - 1], min_bytes - _GRAM + 1)
            start = np.arange(low, min(high, len(data) - min_bytes + 1))
            text = np.searchsorted(offsets, start, side="right") - 1
            whole = start + min_bytes <= offsets[text + 1]
            start, text = start[whole], text[whole]
            if not len(start):
                continue
            at = at[start]
            first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
            content = np.add.reduceat(wordscan.mix(names.of(start, min_bytes)), first)
            at, text, windows = at[first], text[first], np.diff(first, append=len(start))
            ladder = _ladder(names, at, np.maximum(offsets[text], 0), np.minimum(offsets[text + 1], len(data)), min_bytes)
            name = names.by_size[_GRAM.bit_length() - 1][at]
            yield text, at - offsets[text], start[first] - offsets[text], windows, name.view(np.int64), content.view(np.int64), ladder

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in wordscan.slices(batch.column("text")):
                found = list(blocks(batch.column("text").slice(low, high - low)))
                if not found:
                    continue
                text, at, first, windows, name, content, ladder = (np.concatenate(parts) for parts in zip(*found))
                ids = [batch.column(c).to_numpy()[low:high][text] for c in ("key", "version")]
                ladder = pa.FixedSizeBinaryArray.from_buffers(pa.binary(ladder.shape[1]), len(ladder), [None, pa.py_buffer(np.ascontiguousarray(ladder))])
                columns = [*map(pa.array, ids), *(pa.array(x.astype(np.int32)) for x in (at, first, windows)), pa.array(name), pa.array(content)]
                yield pa.RecordBatch.from_arrays([*columns, ladder.cast(pa.binary())], names=["key", "version", "at", "first", "windows", "name", "content", "ladder"])

    return run


def _shared_length(positions: DataFrame, right: list[int], left: list[int]) -> DataFrame:
    """``(id, right, left)``: bounds of the lengths around each position that another one shares.

    Each round pairs the rank of a position with the name of the next stretch, on either side.
    Positions with equal pairs get one new rank and stay; unique ones drop out.
    """
    sides = F.explode(F.array(*(F.struct(F.lit(i).alias("side"), F.lit(first).alias("skip")) for i, first in enumerate((1, len(right))))))
    ranked = positions.select("id", F.col("name").alias("rank"), "ladder", sides.alias("at")).select("id", "rank", "ladder", "at.*")
    lasting = None
    for i in range(max(len(right), len(left)) - 1):
        steps = F.when(F.col("side") == 0, len(right) - 1).otherwise(len(left) - 1)
        paired = ranked.where(steps > i).withColumn("next", F.expr(f"substring(ladder, skip + {i}, 1)"))
        ranks = paired.groupBy("side", "rank", "next").agg(F.min("id").alias("new"), F.count("*").alias("n")).where("n > 1").drop("n")
        ranked = paired.join(ranks, ["side", "rank", "next"]).select("id", F.col("new").alias("rank"), "ladder", "side", "skip")
        ranked = stored(ranked, "ranks")
        lasting = ranked.select("id", "side") if lasting is None else lasting.unionByName(ranked.select("id", "side"))

    def bound(side: int, lengths: list[int]):
        bounds = F.array(*(F.lit(n - 1) for n in lengths[1:]), F.lit(lengths[-1]))
        return F.element_at(bounds, (F.count_if(F.col("side") == side) + 1).cast("int"))

    return positions.select("id").join(lasting, "id", "left").groupBy("id").agg(bound(0, right).alias("right"), bound(1, left).alias("left"))


def _list_windows(min_bytes: int, places: list[int]):
    """Names of the windows listed for each document.

    ``places`` tells which columns hold the key, the version, the text and the list.

    A window that a slice of texts holds several times is known to repeat. One of them stands for
    all; the others get names of their own, which spreads them.
    """

    def slice_windows(part: pa.RecordBatch):
        lists = part.column("ranges")
        listed = lists.flatten()
        offsets = wordscan.buffers(part.column("text"))[1]
        text = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
        first, size = (listed.field(i).to_numpy().astype(np.int64) for i in (0, 1))
        wanted = wordscan.covered(int(offsets[-1]), offsets[text] + first, offsets[text] + first + size)
        for begin, data, bounds, start, end in _pieces(part.column("text"), min_bytes):
            chosen = start + np.flatnonzero(wanted[begin + start : begin + end])
            if len(chosen):
                row = np.searchsorted(bounds, chosen, side="right") - 1
                yield Names(data, min_bytes).of(chosen, min_bytes), row, chosen - bounds[row]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = pa.RecordBatch.from_arrays([batch.column(i) for i in places], names=["key", "version", "text", "ranges"])
            for low, high in wordscan.slices(batch.column("text")):
                part = batch.slice(low, high - low)
                found = list(slice_windows(part))
                if not found:
                    continue
                names, row, first = (np.concatenate(parts) for parts in zip(*found))
                _, one, group, times = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
                ids = [part.column(c).to_numpy()[row] for c in ("key", "version")]
                own = wordscan.mix(_pair(ids[0].view(np.uint64), first.astype(np.uint64)) + ids[1].astype(np.uint64))
                names = np.where(one[group] == np.arange(len(names)), names, own)
                columns = [pa.array(names.view(np.int64)), *map(pa.array, ids), pa.array(first.astype(np.int32)), pa.array(times[group] > 1)]
                yield pa.RecordBatch.from_arrays(columns, names=["window", "key", "version", "first", "known"])

    return run


def _repeated_windows(rows: DataFrame, key: str, version: str, text_col: str, min_bytes: int) -> DataFrame:
    """``(key, version, first, windows)``: runs of windows that occur elsewhere too."""
    texts = rows.select(F.col(key).alias("key"), F.col(version).alias("version"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Blocks are made twice, which costs less than to store them all.
    blocks = texts.mapInArrow(_blocks(min_bytes), _BLOCK_SCHEMA)
    names = blocks.groupBy("name").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed")).where("n > 1")
    # Stored on its own, so that the join can split a name that very many blocks have.
    shared = blocks.join(stored(names.drop("n"), "shared-names"), "name")
    shared = stored(shared.withColumns({c: F.when(F.col("mixed"), F.col(c)) for c in ("name", "content", "ladder")}), "shared-blocks")
    place = ["key", "version", "first", "windows"]
    mixed = shared.where("mixed")
    one = F.min(F.struct("key", "version", "at", "first", "windows", "ladder")).alias("one")
    contents = stored(mixed.groupBy("name", "content").agg(F.count("*").alias("n"), one), "contents")
    copies = mixed.join(contents.where("n > 1").select("name", "content"), ["name", "content"], "left_semi")

    positions = contents.select("name", "one.*").withColumn("id", F.xxhash64("key", "version", "first"))
    reached = _shared_length(positions, _steps(_GRAM, min_bytes), [0, *_steps(_GRAM, min_bytes - _GRAM)])
    begin = F.greatest(F.col("first"), F.col("at") - F.col("left"))
    end = F.least(F.col("first") + F.col("windows") - 1, F.col("at") + F.col("right") - min_bytes)
    ranges = positions.join(reached, "id").select("key", "version", begin.alias("begin"), (end - begin + 1).alias("size")).where("size > 0")
    lists = ranges.groupBy("key", "version").agg(F.collect_set(F.struct("begin", "size")).alias("ranges"))
    # Rows are joined whole: the caller joins them by the same key, and one shuffle of the texts serves both.
    listed = rows.join(lists.toDF(key, version, fresh_name(rows, "ranges")), [key, version])
    places = [listed.columns.index(c) for c in (key, version, text_col, listed.columns[-1])]
    windows = listed.mapInArrow(_list_windows(min_bytes, places), "window long, key long, version int, first int, known boolean")
    again = F.count("*").over(Window.partitionBy("window")) > 1
    found = windows.withColumn("again", again).where("known OR again").select("key", "version", "first", F.lit(1).alias("windows"))
    return shared.where("NOT mixed").select(*place).unionByName(copies.select(*place)).unionByName(found)


_SPAN = pa.struct([("start", pa.int32()), ("bytes", pa.int32())])


def _cut(min_bytes: int, lists_at: int):
    def work(rows: pa.RecordBatch, texts: pa.Array) -> list:
        data, offsets = wordscan.buffers(texts)
        lists = rows.column(lists_at)
        text = np.repeat(np.arange(len(rows)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
        runs = lists.flatten().to_numpy().astype(np.int64)
        first, windows = (runs >> 32) + offsets[text], runs & 0xFFFFFFFF
        gone = wordscan.covered(len(data), first, first + windows + min_bytes - 1)
        change = np.diff(gone.astype(np.int8), prepend=0, append=0)
        inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        split = np.unique(inner[gone[inner] & gone[inner - 1]])
        start = np.sort(np.append(np.flatnonzero(change > 0), split))
        end = np.sort(np.append(np.flatnonzero(change < 0), split))
        owner = np.searchsorted(offsets, start, side="right") - 1
        kept = np.append(0, np.cumsum(~gone))[offsets]
        left = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
        bounds = np.searchsorted(owner, np.arange(len(rows) + 1)).astype(np.int32)
        parts = [(start - offsets[owner]).astype(np.int32), (end - start).astype(np.int32)]
        spans = pa.StructArray.from_arrays([pa.array(x) for x in parts], fields=list(_SPAN))
        size = np.diff(offsets)
        return [left.cast(pa.binary()), pa.array(size), pa.array(size - np.diff(kept)), pa.ListArray.from_arrays(pa.array(bounds), spans)]

    return work


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 400) -> DataFrame:
    """``docs`` with what is left of each text when all repeated strings are gone.

    Texts are UTF-8 bytes. Every byte goes that lies in a string of ``min_bytes`` bytes which also
    starts anywhere else, in the same text or another one; the two may overlap. Strings are judged
    on the input. 64-bit names stand for the strings. Adds

    * ``kept``: the bytes that are left, joined. A cut may fall inside a character, so they are
      binary;
    * ``n_bytes`` and ``n_removed``: bytes before, and bytes removed;
    * ``spans``: the removed runs (first byte, number of bytes).

    A null text has no bytes. Every row is a text of its own: a row that occurs twice repeats all
    of its strings. A new column whose name is taken gets underscores before it.
    """
    if min_bytes < 3 * _GRAM:
        raise ValueError(f"min_bytes must be {3 * _GRAM} or more")
    ship_package(docs.sparkSession)
    key, version, lists = (fresh_name(docs, c) for c in ("key", "version", "runs"))
    short = F.shiftright(F.xxhash64(F.coalesce(text_col, F.lit(""))), 32).cast("int")
    rows = docs.withColumns({key: F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), version: short})
    run = F.shiftleft(F.col("first").cast("long"), 32) + F.col("windows")
    runs = _repeated_windows(rows, key, version, text_col, min_bytes).groupBy("key", "version").agg(F.collect_set(run).alias("runs"))
    rows = rows.join(runs.toDF(key, version, lists), [key, version], "left")
    rows = rows.select(*docs.columns, lists)
    added = "kept binary, n_bytes long, n_removed long, spans array<struct<start: int, bytes: int>>"
    lists_at = len(docs.columns)
    return map_texts(rows, text_col, lambda: _cut(min_bytes, lists_at), added).drop(lists)
