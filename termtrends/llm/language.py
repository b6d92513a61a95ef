"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads a text forwards and backwards, labels every byte with a probability for
each language, and a document's score is their mean over all its bytes. Long texts are read
in stretches of ``STRETCH`` bytes, so every byte of every text takes part and memory stays
bounded. Training is plain numpy: backpropagation through time with Adam steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termtrends.llm import wordscan
from termtrends.llm.frames import map_texts

STRETCH = 64
_PADDING = 256
_LANES = 1024

#: The label of texts without a letter.
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` by name and the languages in the order of the network's outputs.

    For each direction (0 forwards, 1 backwards) ``bytes`` holds what each byte adds to the
    update gate, reset gate and candidate, and ``state`` what the last state adds. ``out``
    and ``bias`` turn both states into one value per language.
    """

    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]


def _softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities along the second axis."""
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _read(codes: np.ndarray, per_byte: np.ndarray, per_state: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (steps x units x texts) after each of the steps of ``codes`` (steps x texts).

    Gates open linearly, from 0 at an input of -0.5 to 1 at 0.5.
    """
    units = per_state.shape[1]
    state = np.zeros((units, codes.shape[1]), np.float32)
    states = np.empty((len(codes), *state.shape), np.float32)
    for t, code in enumerate(codes):
        given, kept = np.take(per_byte, code, axis=0).T, per_state @ state
        gates = given[: 2 * units] + kept[: 2 * units]
        gates += np.float32(0.5)
        np.clip(gates, 0, 1, out=gates)
        update, reset = gates[:units], gates[units:]
        candidate = reset * kept[2 * units :]
        candidate += given[2 * units :]
        np.tanh(candidate, out=candidate)
        if trace is not None:
            trace.append((state, update, reset, candidate, kept[2 * units :]))
        state = states[t] = candidate + update * (state - candidate)
    return states


def _read_back(codes: np.ndarray, per_state: np.ndarray, trace: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time: the gradients of one direction's two sets of weights."""
    carried = np.zeros_like(d_states[0])
    d_given, d_per_state = np.empty((len(codes), 3 * len(carried), codes.shape[1]), np.float32), np.zeros_like(per_state)
    for t in range(len(codes) - 1, -1, -1):
        before, update, reset, candidate, kept = trace[t]
        d = d_states[t] + carried
        d_candidate = d * (1 - update) * (1 - candidate**2)
        d_update = d * (before - candidate) * ((update > 0) & (update < 1))
        d_reset = d_candidate * kept * ((reset > 0) & (reset < 1))
        d_given[t] = np.concatenate((d_update, d_reset, d_candidate))
        through = np.concatenate((d_update, d_reset, d_candidate * reset))
        d_per_state += through @ before.T
        carried = d * update + per_state.T @ through
    flat = codes.ravel()
    d_per_byte = np.stack([np.bincount(flat, d_given[:, i].ravel(), _PADDING + 1) for i in range(d_given.shape[1])], axis=1)
    return d_per_byte, d_per_state


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in stretches (steps x stretches), padded; the text of each stretch."""
    data, offsets = wordscan.buffers(texts)
    number = -(-np.diff(offsets) // STRETCH)
    text = np.repeat(np.arange(len(texts)), number)
    start = offsets[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number))
    at = start + np.arange(STRETCH)[:, None]
    inside = at < offsets[text + 1]
    lower = wordscan.lower_ascii(data)
    return np.where(inside, lower[np.minimum(at, max(len(data) - 1, 0))], _PADDING) if len(data) else at, text


def fit_network(texts: list[str], labels: np.ndarray, languages: tuple[str, ...], units: int, steps: int, seed: int) -> LanguageModel:
    """Train on every byte of ``texts``; each byte's label is that of its text."""
    rng = np.random.default_rng(seed)
    codes, text = _codes(pa.array(texts, pa.string()))
    labels = labels[text]
    count, batch = len(languages), 256
    weights = {f"bytes{d}": rng.normal(0, 0.2, (_PADDING + 1, 3 * units)) for d in (0, 1)}
    weights |= {f"state{d}": rng.normal(0, 0.5 * units**-0.5, (3 * units, units)) for d in (0, 1)}
    weights |= {"out": rng.normal(0, 0.3, (count, 2 * units)), "bias": np.zeros((count, 1))}
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = rng.integers(0, codes.shape[1], batch)
        seen = codes[:, some]
        real = (seen != _PADDING)[:, None, :]
        ways = seen, seen[::-1]
        traces: tuple[list, list] = ([], [])
        ahead, back = (_read(ways[d], weights[f"bytes{d}"], weights[f"state{d}"], traces[d]) for d in (0, 1))
        both = np.concatenate((ahead, back[::-1]), axis=1)
        error = _softmax(weights["out"] @ both + weights["bias"])
        error[:, labels[some], np.arange(batch)] -= 1
        error *= real / np.float32(real.sum())
        grads = {"out": np.tensordot(error, both, ((0, 2), (0, 2))), "bias": error.sum(axis=(0, 2))[:, None]}
        d_both = weights["out"].T @ error
        d_states = d_both[:, :units], d_both[::-1, units:]
        for d in (0, 1):
            grads[f"bytes{d}"], grads[f"state{d}"] = _read_back(ways[d], weights[f"state{d}"], traces[d], d_states[d])
        rate = np.float32(0.02 * min(1.0, 2 * (1 - step / (steps + 1))))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + np.float32(1e-8))
    return LanguageModel(languages, weights)


def _low_draws(rows: DataFrame, wanted: int) -> dict[str, int]:
    """For each label, how many binary digits the draws may have so that about ``wanted`` texts or more remain.

    Draws are spread evenly, so one digit less halves their number. No group of rows is
    gathered: only counts leave the tasks, however many texts a language has.
    """
    counts = rows.groupBy("label", F.length(F.bin("draw")).alias("digits")).agg(F.approx_count_distinct("draw").alias("texts"))
    low: dict[str, int] = {}
    found: dict[str, int] = {}
    for label, digits, texts in sorted(counts.collect()):
        if found.get(label, 0) < 1.2 * wanted:
            low[label], found[label] = digits, found.get(label, 0) + texts
    return low


def train_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    rows_per_language: int = 1500,
    units: int = 8,
    steps: int = 400,
    seed: int = 1,
) -> LanguageModel | None:
    """Learn the languages of ``label_col`` from a bounded sample of labelled rows.

    ``rows_per_language`` texts with a letter are drawn for each language by a hash of the
    text, and two pieces of at most ``STRETCH`` characters are taken from each, at places
    that depend on the hash. Repeated texts count once. Without any labelled text the
    result is ``None``.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    draw = F.xxhash64(text_col).bitwiseAND(F.lit((1 << 63) - 1))
    rows = rows.select(F.col(label_col).cast("string").alias("label"), draw.alias("draw"), F.col(text_col).alias("text"))
    low = _low_draws(rows, rows_per_language)
    if not low:
        return None
    pieces = [
        F.expr(f"substring(text, 1 + int(pmod(xxhash64(draw, {i}), greatest(length(text) - {STRETCH}, 0) + 1)), {STRETCH})") for i in (0, 1)
    ]
    limits = F.create_map(*(F.lit(x) for pair in low.items() for x in pair))
    sample = (
        rows.where(F.length(F.bin("draw")) <= limits[F.col("label")])
        .select("label", "draw", F.array(*pieces).alias("text"))
        .distinct()
        .withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("draw", "text")))
        .where(F.col("rank") <= rows_per_language)
        .select("label", "draw", "text")
        .collect()
    )
    sample.sort()
    languages = tuple(sorted({r.label for r in sample}))
    labels = np.array([languages.index(r.label) for r in sample for _ in r.text])
    return fit_network([t for r in sample for t in r.text], labels, languages, units, steps, seed)


def _predict(model: LanguageModel):
    w, count = model.weights, len(model.languages)
    units = w["state0"].shape[1]

    def work(rows: pa.RecordBatch, texts: pa.Array) -> list:
        codes, text = _codes(texts)
        total = np.zeros((len(texts), count))
        for low in range(0, len(text), _LANES):
            some = np.ascontiguousarray(codes[:, low : low + _LANES])
            values = w["out"][:, :units] @ _read(some, w["bytes0"], w["state0"])
            values += w["out"][:, units:] @ _read(some[::-1], w["bytes1"], w["state1"])[::-1]
            values += w["bias"]
            values = _softmax(values) * (some != _PADDING)[:, None, :]
            np.add.at(total, text[low : low + _LANES], values.sum(axis=0).T)
        best = total.argmax(axis=1)
        length = np.maximum(total.sum(axis=1), 1e-9)
        score = np.minimum(total[np.arange(len(texts)), best] / length, 1.0)
        return [pa.array([model.languages[i] for i in best.tolist()]), pa.array(score)]

    return work


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from every byte of each whole text.

    ``score`` is the mean probability of the predicted language over the bytes. Texts that
    are null or have no letter are ``und`` with score 0, and so is every text if ``model``
    is ``None``. Only the text decides; equal texts get equal results.
    """
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if model is None:
        model, letters = LanguageModel((UNDETERMINED,), fit_network(["a"], np.zeros(1, int), (UNDETERMINED,), 1, 0, 0).weights), F.lit(False)
    found = map_texts(docs, text_col, lambda: _predict(model), "lang_pred string, score double")
    language, score = found.columns[-2:]
    return found.withColumns({language: F.when(letters, F.col(language)).otherwise(UNDETERMINED), score: F.when(letters, F.col(score)).otherwise(0.0)})


def keep_identified(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text", min_score: float = 0.0, label_col: str | None = None
) -> DataFrame:
    """The rows of ``docs`` whose language is known with at least ``min_score``.

    ``label_col`` names a column that takes the identified language; without it rows are
    unchanged. If ``model`` is ``None``, no language can be told apart, and every text with a
    letter stays as it is.
    """
    if model is None:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = identify_language(docs, model, text_col)
    language, score = found.columns[-2:]
    found = found.where((F.col(language) != UNDETERMINED) & (F.col(score) >= min_score))
    return found.select(*(F.col(language).alias(c) if c == label_col else c for c in docs.columns))
