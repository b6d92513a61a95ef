"""Search of training texts for passages of benchmark items.

1. A Bloom filter over the windows of all items picks the stretches of each text that may
   hold one. Its size is bounded; a fuller filter lets more stretches through, never fewer.
2. The items are dealt to blocks of about ``BLOCK_WORDS`` words, long items in overlapping
   pieces. A stretch goes to the blocks that hold one of its windows, found by a join of window
   hashes, and the stretches of a block form packs. A task takes one pack, merges the
   block's items into a generalised suffix automaton over normalised words and streams the
   stretches through it word by word. The automaton always knows the longest run of words,
   ending here, that stands in some item. Where that run reaches a window, the window's
   words are hits and its items are known from the state.
3. The hits of a text in all blocks are united.

No step holds the whole benchmark in one process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.llm import wordscan
from termtrends.llm.frames import fresh_name, map_rows, map_texts, stored
from termtrends.session import ship_package

#: Words of benchmark text in one automaton, which takes some 700 bytes a word.
BLOCK_WORDS = 200_000
#: Longest piece of an item; pieces are small against a block, so that blocks are of like size.
PIECE_WORDS = 10_000
#: Words of candidate stretches that are searched in one go.
PACK_WORDS = 500_000
#: The Bloom filter has 32 bits for each benchmark word, but at most 2 to the power of this.
MAX_FILTER_POWER = 28
_PROBES = 3


class SuffixAutomaton:
    """Every run of words of every item, in one automaton.

    ``length`` is the longest run that leads to a state and ``link`` the state of its
    longest suffix that occurs in more places. ``window`` is the number of words that
    counts as an occurrence; an item of fewer words counts as a whole.
    """

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, set] = {}
        self.whole: dict[int, list] = {}
        self.shortest = window

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state for just the runs that end in ``word`` after ``state``."""
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def label(self, item, words: list[int]) -> None:
        """Note where the windows of an item end; call it after every item has been added."""
        size = min(self.window, len(words))
        state = length = 0
        for word in words:
            state, length = self.step(state, length, word)
            if length >= size:
                at = self.at_length(state, size)
                if size == self.window:
                    self.items.setdefault(at, set()).add(item)
                else:
                    self.whole.setdefault(at, []).append((size, item))
                    self.shortest = min(self.shortest, size)

    def at_length(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run that leads to ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """Read a word: the new state, and how many of the last words stand in an item."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        target = self.next[state].get(word)
        return (0, 0) if target is None else (target, length + 1)

    def occurrences(self, words: list[int]):
        """``(end, size, items)`` of every window that ends in the run of words."""
        state = length = 0
        for end, word in enumerate(words, 1):
            state, length = self.step(state, length, word)
            if length >= self.window:
                yield end, self.window, self.items.get(self.at_length(state, self.window), ())
            if self.whole and length >= self.shortest:
                at = state
                while at > 0:
                    for size, item in self.whole.get(at, ()):
                        if size <= length:
                            yield end, size, (item,)
                    at = self.link[at]


def _normalised_words(texts: pa.Array) -> wordscan.Words:
    data, offsets = wordscan.buffers(texts)
    return wordscan.find_words(wordscan.lower_ascii(data), offsets, wordscan.NOT_ALPHANUMERIC)


def _item_pieces(items: DataFrame, window: int) -> DataFrame:
    """``(item, words)``: the word hashes of each item, cut so that every window is whole in a piece."""
    longest = max(PIECE_WORDS, 2 * window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in wordscan.slices(batch.column(1)):
                words = _normalised_words(batch.column(1).slice(low, high - low))
                hashes, first = words.hash.view(np.int64), np.searchsorted(words.text, np.arange(high - low + 1)).tolist()
                ids, pieces = [], []
                for item, start, end in zip(batch.column(0)[low:high].to_pylist(), first[:-1], first[1:]):
                    for at in range(start, max(end - window + 1, min(start + 1, end)), longest - window + 1):
                        ids.append(item)
                        pieces.append(hashes[at : min(at + longest, end)])
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(pieces, pa.list_(pa.int64()))], names=["item", "words"])

    return items.mapInArrow(run, "item long, words array<long>")


def _windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows of ``size`` words within one owner."""
    values = wordscan.hash_windows(hashes, size)
    at = np.flatnonzero(owner[: len(values)] == owner[size - 1 :][: len(values)])
    return at, values[at] ^ np.uint64(size)


def _bits(values: np.ndarray, power: int) -> list[np.ndarray]:
    """The filter bits of each window."""
    bits = []
    for _ in range(_PROBES):
        values = wordscan.mix(values)
        bits.append((values >> np.uint64(64 - power)).astype(np.int64))
    return bits


def _piece_windows(words: pa.Array, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Piece and hash of every window; a piece of fewer words than ``window`` is one as a whole."""
    number = words.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(words)), number)
    hashes = words.flatten().to_numpy().view(np.uint64)
    for size in np.unique(np.minimum(number, window)).tolist():
        some = (np.minimum(number, window) == size)[owner]
        at, values = _windows(hashes[some], owner[some], size)
        yield owner[some][at], values


def _filter(pieces: DataFrame, window: int, power: int) -> np.ndarray:
    """Bloom filter of all windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << power - 3, np.uint8)
        for batch in batches:
            for _, values in _piece_windows(batch.column(1), window):
                for bits in _bits(values, power):
                    bits = np.unique(bits)
                    places, first = np.unique(bits >> 3, return_index=True)
                    if len(first):
                        table[places] |= np.bitwise_or.reduceat((1 << (bits & 7)).astype(np.uint8), first)
        yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()], pa.binary())], names=["bits"])

    table = np.zeros(1 << power - 3, np.uint8)
    for row in pieces.mapInArrow(run, "bits binary").toLocalIterator():
        table |= np.frombuffer(row.bits, np.uint8)
    return table


def _window_blocks(window: int):
    """``(window, block)``: the blocks in which the hash of a window stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column(0).to_numpy()
            for piece, values in _piece_windows(batch.column(1), window):
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(block[piece])], names=["window", "block"])

    return run


def _edges(hit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of hits; runs end where a text does."""
    edge = np.diff(np.concatenate(([False], hit, [False])).astype(np.int8))
    inner = np.unique(first[(first > 0) & (first < len(hit))])
    inner = inner[hit[inner] & hit[inner - 1]]
    return np.sort(np.concatenate((np.flatnonzero(edge == 1), inner))), np.sort(np.concatenate((np.flatnonzero(edge == -1), inner)))


def _stretches(table: np.ndarray, sizes: list[int], power: int):
    """The stretches of each text that the filter lets through, with the hashes of their windows."""

    def work(rows: pa.RecordBatch, texts: pa.Array) -> list:
        words = _normalised_words(texts)
        low, high, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for size in sizes:
            at, values = _windows(words.hash, words.text, size)
            passed = np.ones(len(at), bool)
            for bits in _bits(values, power):
                some = np.flatnonzero(passed)
                passed[some] = table[bits[some] >> 3] >> (bits[some] & 7).astype(np.uint8) & 1
            low.append(at[passed])
            high.append(at[passed] + size)
            hashes.append(values[passed])
        start = np.concatenate(low)
        order = np.argsort(start, kind="stable")
        hit = wordscan.covered(len(words.hash), start, np.concatenate(high))
        first = np.searchsorted(words.text, np.arange(len(texts) + 1))
        begin, end = _edges(hit, first)
        text = words.text[begin]
        runs = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(end - begin))).astype(np.int32)), pa.array(words.hash[hit].view(np.int64))
        )
        windows = pa.ListArray.from_arrays(
            pa.array(np.append(np.searchsorted(start[order], begin), len(start)).astype(np.int32)),
            pa.array(np.concatenate(hashes)[order].view(np.int64)),
        )
        found = pa.StructArray.from_arrays([pa.array((begin - first[text]).astype(np.int32)), runs, windows], names=["start", "words", "windows"])
        return [pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)), found)]

    return work


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open ranges in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], high))
        else:
            out.append((low, high))
    return out


def _search(window: int):
    """Hits of a pack of stretches in a block of items, one row for each stretch that has some."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                pack, block = (batch.column(i)[row].values for i in (0, 1))
                automaton, runs = SuffixAutomaton(window), [r.values.to_pylist() for r in block.field("words")]
                for words in runs:
                    automaton.add(words)
                for item, words in zip(block.field("item").to_pylist(), runs):
                    automaton.label(item, words)
                found = []
                for key, check, start, words in zip(*(pack.field(name) for name in ("key", "check", "start", "words"))):
                    spans, items, start = [], set(), start.as_py()
                    for end, size, names in automaton.occurrences(words.values.to_pylist()):
                        spans.append((start + end - size, start + end))
                        items.update(names)
                    if spans:
                        spans = [{"low": low, "high": high} for low, high in _united(spans)]
                        found.append({"key": key.as_py(), "check": check.as_py(), "spans": spans, "items": sorted(items - {None})})
                yield pa.RecordBatch.from_pylist(found, _FOUND)

    return run


_RANGES = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
_FOUND = pa.schema([("key", pa.int64()), ("check", pa.int64()), ("spans", _RANGES), ("items", pa.list_(pa.int64()))])


def _unite():
    def work(rows: pa.RecordBatch) -> list:
        united = [_united([(s["low"], s["high"]) for s in spans]) for spans in rows.column(2).to_pylist()]
        spans = [[{"start": low, "words": high - low} for low, high in u] for u in united]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32())]))
        return [pa.array([sum(high - low for low, high in u) for u in united], pa.int64()), pa.array(spans, kind)]

    return work


def _count_words():
    def work(rows: pa.RecordBatch, texts: pa.Array) -> list:
        data, offsets = wordscan.buffers(texts)
        words = wordscan.find_words(data, offsets, wordscan.NOT_ALPHANUMERIC, hashed=False)
        return [pa.array(np.bincount(words.text, minlength=len(texts)).astype(np.int64))]

    return work


_STRETCHES = "stretches array<struct<start: int, words: array<long>, windows: array<long>>>"


def _searches(stretches: DataFrame, pieces: DataFrame, n_blocks: int, window: int) -> DataFrame:
    """``(texts, pieces)``: packs of stretches, each with a block of items that holds windows of all of them."""
    deal = F.pmod(F.xxhash64("item", "words"), F.lit(n_blocks))
    pieces = pieces.withColumn("block", deal)
    places = pieces.select("block", "words").mapInArrow(_window_blocks(window), "window long, block long").distinct()
    place = ["key", "check", "start"]
    routes = stretches.select(*place, F.explode("windows").alias("window")).join(places, "window").select(*place, "block").distinct()
    sent = stored(stretches.drop("windows").join(routes, place), "benchmark_stretches")
    # Few blocks are searched by all cores; in a large one, each automaton reads PACK_WORDS words.
    least = -(-stretches.sparkSession.sparkContext.defaultParallelism // n_blocks)
    packs = F.greatest(F.ceil(F.sum(F.size("words")) / PACK_WORDS), F.lit(least)).cast("int")
    loads = stored(sent.groupBy("block").agg(packs.alias("packs")), "benchmark_loads")
    pack = F.pmod(F.xxhash64(*place), F.col("packs")).cast("int")
    texts = sent.join(loads, "block").groupBy("block", pack.alias("pack")).agg(F.collect_list(F.struct(*place, "words")).alias("texts"))
    blocks = pieces.groupBy("block").agg(F.collect_list(F.struct("item", "words")).alias("pieces"))
    blocks = blocks.join(loads, "block").select("block", "pieces", F.explode(F.sequence(F.lit(0), F.col("packs") - 1)).alias("pack"))
    n_packs = loads.agg(F.sum("packs")).first()[0] or 1
    return texts.join(blocks, ["block", "pack"]).repartition(n_packs, "block", "pack").select("texts", "pieces")


def _hits(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``(key, check, items, n_hit, spans)`` of each text of ``(key, check, text)`` with a hit."""
    spark = texts.sparkSession
    ship_package(spark)
    pieces = stored(_item_pieces(items, window), "benchmark_pieces")
    size = F.size("words")
    sizes = {r[0]: r[1] for r in pieces.groupBy(F.least(size, F.lit(window))).agg(F.sum(size)).collect()}
    total = sum(sizes.values())
    power = min(max(32 * total, 1 << 10).bit_length(), MAX_FILTER_POWER)
    table = _filter(pieces, window, power)
    chosen = map_texts(texts, "text", lambda: _stretches(table, sorted(sizes), power), _STRETCHES)
    chosen = chosen.where(F.size("stretches") > 0).drop("text").dropDuplicates(["key", "check"])
    chosen = stored(chosen, "benchmark_candidates")
    stretches = chosen.select("key", "check", F.inline("stretches"))
    pairs = _searches(stretches, pieces, max(-(-total // BLOCK_WORDS), 1), window)
    found = pairs.mapInArrow(_search(window), "key long, check long, spans array<struct<low: int, high: int>>, items array<long>")
    found = found.groupBy("key", "check").agg(
        F.flatten(F.collect_list("spans")).alias("ranges"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    united = map_rows(found, _unite, "n_hit long, spans array<struct<start: int, words: int>>")
    return stored(united.drop("ranges"), "benchmark_hits")


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    min_coverage: float = 0.05,
) -> DataFrame:
    """``docs`` with the benchmark passages that each whole text contains.

    Texts and items are lower-cased (A-Z) and cut into words of ASCII letters, digits and
    non-ASCII characters. ``window`` consecutive words of an item, or all words of a shorter
    item, are a window; every word of a text that lies in an occurrence of one is a hit.

    Adds ``n_words``, ``n_hit``, ``items`` (ids of the items found, ascending), ``spans`` of
    hits (first word, words), and ``contaminated``: some word is a hit, and hits make up at
    least ``min_coverage`` of the words. A null text has no words. Items without words find
    nothing; an item without an id makes hits but is not listed; rows that share an item id
    are one item.

    The benchmark may be of any size. Texts are searched when this is called; the returned
    rows are joined to what was found by two hashes of their text.
    """
    text = F.col(text_col)
    keys = F.xxhash64(text), F.xxhash64(F.lit(1), text)
    texts = docs.select(keys[0].alias("key"), keys[1].alias("check"), text.alias("text"))
    hits = _hits(texts, benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col)), window)
    found = map_texts(docs, text_col, _count_words, "n_words long")
    n_words = found.columns[-1]
    key, check, items, n_hit, spans = names = [fresh_name(found, f"_{c}") for c in hits.columns]
    found = found.join(hits.toDF(*names), (keys[0] == F.col(key)) & (keys[1] == F.col(check)), "left")
    for name, value in ("n_hit", F.coalesce(n_hit, F.lit(0))), ("items", F.coalesce(items, F.array())), ("spans", F.coalesce(spans, F.array())):
        found = found.withColumn(fresh_name(found, name), value)
        n_hit = found.columns[-1] if name == "n_hit" else n_hit
    rule = (F.col(n_hit) > 0) & (F.col(n_hit) >= F.col(n_words) * F.lit(min_coverage))
    return found.withColumn(fresh_name(found, "contaminated"), rule).drop(*names)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged; see ``find_benchmark_text``."""
    found = find_benchmark_text(docs, benchmark, text_col, **options)
    return found.where(~F.col(found.columns[-1])).select(*docs.columns)
