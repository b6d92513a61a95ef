"""Quality rules kept as a ledger: each document's measurements and one bit per failed rule.

Every rule is evaluated once. Which rules decide is a matter of policy: a policy is a named
version of a set of rules, applied to the stored bits. Trying another policy, or asking what
a rule contributes, reads the ledger and never the texts.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrends.llm import wordscan
from termtrends.llm.frames import fresh_name, map_texts

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
_REPEAT_WORDS = 8

#: Rules by bit, lowest first. Each says which measurements fail it.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "odd_word_length": lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    "mostly_capitals": lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"],
}

#: Policies by version: the rules that reject a document.
POLICIES = {
    "1": ("too_few_words", "repeated_passages"),
    "2": tuple(RULES),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True


def _repeats(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur twice or more in their group, and which of those are not the first."""
    keys = hashes ^ wordscan.mix(groups.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    several, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    several[order] = same[:-1] | same[1:]
    later[order] = same[:-1]
    return several, later


def _measure(rows: pa.RecordBatch, texts: pa.Array) -> list:
    data, offsets = wordscan.buffers(texts)
    count = len(texts)
    words = wordscan.find_words(data, offsets)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[offsets[1:]] - total[offsets[:-1]]

    inside = (~wordscan.WHITE_SPACE)[data]
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate((offsets[:-1][np.diff(offsets) > 0], breaks + 1)))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    ends = np.where(data[ends - 1] == 0x0A, ends - 1, ends) if len(ends) else ends
    full = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[full], ends[full]
    line_text = np.searchsorted(offsets, starts, side="right") - 1
    _, later_line = _repeats(line_text, wordscan.hash_spans(data, starts, ends))

    windows = wordscan.hash_windows(words.hash, _REPEAT_WORDS)
    whole = np.flatnonzero(words.text[: len(windows)] == words.text[_REPEAT_WORDS - 1 :][: len(windows)])
    several, _ = _repeats(words.text[whole], windows[whole])
    repeated = wordscan.covered(len(words.hash), whole[several], whole[several] + _REPEAT_WORDS)

    measures = (
        np.bincount(words.text, minlength=count),
        per_text(inside & ((data & 0xC0) != 0x80)),
        per_text(_SYMBOL[data]),
        np.bincount(line_text[later_line], minlength=count),
        np.bincount(words.text[repeated], minlength=count),
        np.bincount(line_text, minlength=count),
        per_text(_UPPER[data]),
    )
    return [pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in measures], names=list(_MEASURES))]


def quality_ledger(docs: DataFrame, text_col: str = "text", rules: dict[str, str] = RULES) -> DataFrame:
    """``docs`` without its text, with ``measures`` and ``failures`` of each whole text.

    Words are runs of characters other than ASCII white space. ``measures`` holds the numbers
    of words, code points in words, characters of ``#*$%&|<>``, lines equal to an earlier line
    (lines without a word do not count), words in passages of eight words that occur twice or
    more in the text, lines with a word, and capitals A-Z. Bit *i* of ``failures`` is set if
    the document fails the *i*-th of ``rules``, at most 63. A null text measures like an
    empty one: all numbers are 0. Repeated rows each get their own row.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds 63 rules at most")
    fields = ", ".join(f"{m}: long" for m in _MEASURES)
    measured = map_texts(docs, text_col, lambda: _measure, f"measures struct<{fields}>")
    measures = F.col(measured.columns[-1])
    bits = [F.when(fails(measures), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, fails in enumerate(rules.values())]
    failures = functools.reduce(Column.bitwiseOR, bits, F.lit(0).cast("long"))
    return measured.withColumn(fresh_name(measured, "failures"), failures).drop(text_col)


def policy_mask(policy: Iterable[str], rules: Iterable[str] = RULES) -> int:
    """The bits of a policy's rules."""
    bits = {name: 1 << i for i, name in enumerate(rules)}
    return sum(bits[name] for name in set(policy))


def passes(failures: Column, policy: Iterable[str], rules: Iterable[str] = RULES) -> Column:
    """Whether a document with these failure bits meets a policy."""
    return failures.bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: Iterable[str], rules: Iterable[str] = RULES, failures_col: str = "failures") -> DataFrame:
    """What each rule of a policy contributes: one row per rule.

    ``failing`` documents fail the rule; ``failing_alone`` fail no other rule of the policy,
    so the policy without this rule would keep them. The ledger is first counted by failure
    pattern; an empty ledger gives zeros.
    """
    policy = tuple(policy)
    patterns = (
        ledger.groupBy(F.col(failures_col).bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")).alias("pattern"))
        .agg(F.count("*").alias("documents"))
    )
    bits = {name: F.lit(policy_mask([name], rules)).cast("long") for name in policy}
    totals = patterns.agg(
        *(
            F.struct(
                F.coalesce(F.sum(F.when(F.col("pattern").bitwiseAND(bit) != 0, F.col("documents"))), F.lit(0)).alias("failing"),
                F.coalesce(F.sum(F.when(F.col("pattern") == bit, F.col("documents"))), F.lit(0)).alias("failing_alone"),
            ).alias(f"r{i}")
            for i, bit in enumerate(bits.values())
        )
    )
    rows = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.col(f"r{i}.failing"), F.col(f"r{i}.failing_alone")) for i, name in enumerate(bits))))
    return totals.select(rows.alias("row")).select("row.*")
