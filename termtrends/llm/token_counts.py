"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a byte trie with failure links. The last byte of a word is a symbol of its
own, so tokens that only end words match there and nowhere else. When a word leaves the trie at a node, the
link says where reading goes on, and a stored number says how many tokens the greedy match
has finished by then. Counting therefore reads each byte once and builds no token.
"""

from __future__ import annotations

import json
import unicodedata
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from termtrends.llm.frames import map_texts

#: Added to the last byte of a word.
_LAST = 256
#: Words whose counts a task keeps at most.
_CACHED = 300_000


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def _marked(word: bytes) -> list[int]:
    symbols = list(word)
    if symbols:
        symbols[-1] += _LAST
    return symbols


class TokenCounter(dict):
    """Number of tokens of a word; as a dict, of the words met lately.

    ``tokens`` match before the end of a word and ``last`` at its end; without ``last``,
    ``tokens`` match there too.
    """

    def __init__(self, tokens: Iterable[bytes], last: Iterable[bytes] | None = None):
        tokens = list(tokens)
        self.moves: list[dict[int, int]] = [{}]
        final = {0: False}
        for token in [*map(list, tokens), *map(_marked, tokens if last is None else last)]:
            node = 0
            for byte in token:
                node = self.moves[node].setdefault(byte, len(self.moves))
                if node == len(self.moves):
                    self.moves.append({})
            final[node] = True
        missing = [b for b in range(2 * _LAST) if not final.get(self.moves[0].get(b, 0))]
        if missing:
            raise ValueError(f"{len(missing)} single bytes, inside or at the end of words, are no tokens, so some words have no count")
        self.link, self.done = [0] * len(self.moves), [0] * len(self.moves)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.moves[parent].items():
                queue.append(node)
                if final.get(node):
                    self.done[node] = 1
                else:
                    at, done = self.link[parent], self.done[parent]
                    while byte not in self.moves[at]:
                        done += self.done[at]
                        at = self.link[at]
                    self.link[node], self.done[node] = self.moves[at][byte], done

    def __missing__(self, word: str) -> int:
        node = count = 0
        moves, link, done = self.moves, self.link, self.done
        for byte in _marked(word.encode()):
            while byte not in moves[node]:
                count += done[node]
                node = link[node]
            node = moves[node][byte]
        while node:
            count += done[node]
            node = link[node]
        if len(self) >= _CACHED:
            self.clear()
        self[word] = count
        return count


def load_vocabulary(path: str) -> tuple[set[bytes], set[bytes], str]:
    """Tokens inside words, tokens at their end, and word pattern of a byte-level ``tokenizer.json``.

    In a vocabulary without word-end marks, all tokens are in both sets.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {t["content"] for t in tokenizer["added_tokens"]}
    alphabet, mark = _byte_alphabet(), tokenizer["model"].get("end_of_word_suffix")
    inside, last = set(), set()
    for token in tokenizer["model"]["vocab"].keys() - special:
        ends = bool(mark) and token.endswith(mark)
        raw = bytes(alphabet[c] for c in (token.removesuffix(mark) if ends else token))
        if raw:
            (last if ends else inside).add(raw)
    split = tokenizer["pre_tokenizer"]["pretokenizers"][0]
    return inside, last if mark else inside, split["pattern"]["Regex"]


def count_tokens(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of each whole text.

    Texts are composed (NFC), lower-cased and cut into words by the vocabulary's pattern;
    each word is cut into the longest tokens from left to right, where tokens with a word-end
    mark match only at the end of a word and the others only before it. A null or empty text has
    no words. ``vocabulary_path`` is a file that the executors can open.
    """

    def make():
        inside, last, pattern = load_vocabulary(vocabulary_path)
        counter, words = TokenCounter(inside, last), regex.compile(pattern).findall

        def work(rows: pa.RecordBatch, texts: pa.Array) -> list:
            found = []
            for text in texts.to_pylist():
                parts = words(unicodedata.normalize("NFC", text).lower()) if text else []
                found.append((len(parts), sum(map(counter.__getitem__, parts))))
            return [pa.array([n[i] for n in found], pa.int64()) for i in (0, 1)]

        return work

    return map_texts(docs, text_col, make, "n_words long, n_tokens long")
