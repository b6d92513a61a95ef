"""Archives, piece encoding and chats: exact round trips and the sentencepiece library.

All texts here are made up for the tests.
"""

import base64
import hashlib
import os
import random

from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

from termtrends.llm.archives import arc_documents, as_warc, read_arc, read_warc, write_warc
from termtrends.llm.chats import CONTROL, escape, fold_events, format_conversations, parse, render, unescape
from termtrends.llm.pieces import CharacterMap, decode_pieces, encode_pieces


def arc(version, bodies):
    fields = "200 - - 0 x.arc " if version == 2 else ""
    block = b"%d 0 Test\nfields\n" % version
    out = f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain {fields}{len(block)}\n".encode() + block + b"\n"
    for name, body in bodies:
        answer = b"HTTP/1.0 200 OK\nServer: x\n\n" + body
        out += f"http://x.example/{name} 192.0.2.1 20010203040506 text/html {fields}{len(answer)}\n".encode() + answer + b"\n"
    return out


def test_arc_to_warc_and_back(spark, tmp_path):
    odd = b"WARC/1.1\r\n\r\n\xff\x00 http://a 1 2 3 4\n\r\n\r\n"
    bodies = [(1, b"same"), (2, odd), (3, b""), (4, b"same"), (5, b"same"), (6, b""), (7, b"x" * 300_000)]
    files = spark.createDataFrame([(arc(1, bodies[:4]),), (arc(2, bodies[4:]),), (None,), (b"",)], "content binary")
    page = F.substring_index("url", "/", -1).cast("int")
    write_warc(as_warc(read_arc(files), rank=page), str(tmp_path / "warc"), records_per_file=2)
    rows = {int(r["url"].rpartition("/")[2]): r for r in read_warc(spark, str(tmp_path / "warc"), payloads=True).collect()}
    assert sorted(rows) == [n for n, _ in bodies]
    for name, body in bodies:
        assert rows[name]["payload_bytes"] == len(body)
        assert rows[name]["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert rows[name]["payload"] == (None if name in (1, 3, 4) else body)
        assert rows[name]["time"] == "2001-02-03T04:05:06Z"
    assert {n: r["refers_to_id"] for n, r in rows.items() if r["record_type"] == "revisit"} == {
        1: rows[5]["record_id"], 4: rows[5]["record_id"], 3: rows[6]["record_id"]
    }
    long_only = as_warc(read_arc(files), rank=page, min_bytes=5)
    assert long_only.where("first IS NOT NULL").count() == 0


def test_damaged_arc_is_an_error():
    whole = arc(1, [(1, b"body")])
    try:
        list(arc_documents(whole[:-5]))
    except ValueError as error:
        assert "bad ARC header" in str(error)
    else:
        raise AssertionError("a cut record passed")


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, rng = SentencePieceProcessor(model_file=path), random.Random(5)
    parts = ["a", "the", " ", "  ", "▁", "é", "日", "\n", "😀", "</s>", "<0x0A>", "\t", "\x00", "​", "\r", "ß", "A" * 30, " " * 17]
    texts = [None, "", " ", "A" * 30_000, *("".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300))]
    encoded = encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    for row in decode_pieces(encoded, path).collect():
        text = texts[row["doc_id"]] or ""
        ids = library.encode(text)
        assert row["ids"] == [*ids, library.eos_id()]
        assert row["decoded"] == library.decode(row["ids"])
        assert row["ends"] == [*(p.end for p in library.encode(text, return_type="proto").pieces), len(text.encode())]


def test_character_map_equals_the_library():
    library, rng = SentencePieceNormalizer(rule_name="nmt_nfkc"), random.Random(6)
    spec = NormalizerSpec.FromString(library.serialized_normalizer_spec())
    rules = CharacterMap(spec.precompiled_charsmap)
    parts = ["a", "ﬁ", "Å", "Å", "　", " ", "①", "ｶﾞ", "é", "​", "½", "한", "™", "\r\n"]
    for _ in range(500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(20)))
        raw, source = rules.apply(text.encode(), True)
        assert raw.decode() == library.normalize(text).replace("▁", " ").removeprefix(" ")
        assert len(source) == len(raw) + 1 and list(source) == sorted(source)


def test_template_is_reversible():
    rng = random.Random(7)
    parts = ["<", "|", "end", "|>", "\\", "</s>", "[INST]", "s>", "</", "<|turn|>", "<|end|>", "\n", "%0A", "%", "a"]
    for _ in range(20_000):
        text, role = ("".join(rng.choice(parts) for _ in range(rng.randrange(n))) for n in (8, 3))
        assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROL)
        formatted, mask = render([(role, text), ("assistant", text)])
        assert parse(formatted) == [(role, text), ("assistant", text)]
        assert unescape(formatted[slice(*mask[-1])]) == text


def test_events_fold_to_final_messages(spark):
    events = [
        (1, 1, 2, "delta", None, "lo"), (1, 1, 1, "start", "user", "Hel"), (1, 1, 1, "start", "user", "Hel"),
        (1, 2, 1, "start", "assistant", "Wrong"), (1, 2, 3, "regenerate", None, "Ri"), (1, 2, 4, "delta", None, "ght"), (1, 2, 2, "delta", None, "!"),
        (1, 3, 1, "delta", "user", None), (2, None, None, None, None, None),
    ]
    frame = spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string")
    rows = {r["conv_id"]: r for r in format_conversations(fold_events(frame)).collect()}
    assert parse(rows[1]["formatted"]) == [("user", "Hello"), ("assistant", "Right"), ("user", "")]
    assert [rows[1]["formatted"][m["start"] : m["end"]] for m in rows[1]["mask"]] == ["Right"]
    assert parse(rows[2]["formatted"]) == [("", "")]
    assert format_conversations(fold_events(frame.limit(0))).count() == 0
