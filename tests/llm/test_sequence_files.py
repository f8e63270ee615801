"""Token sequences written and read again. All texts are made up for the tests."""

import os
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from ohlcforge.llm import sequence_files
from ohlcforge.llm.encoding import default_tokenizer
from ohlcforge.llm.sequence_files import masked_crcs, read_sequences, write_sequences

TEXTS = [None, "", "one", "Two words", "x" * 300_000, "Übung  macht\n\n den  Meister 漢字 🙂 <|endoftext|>"] * 3


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums():
    assert crc32c(b"123456789") == 0xE3069283  # the published check value
    sizes = np.array([0, 1, 2, 3, 4, 5, 8, 255, 256, 257, 512, 1000, 3000])
    data = np.random.default_rng(1).integers(0, 256, sizes.sum(), dtype=np.uint8)
    ends = np.cumsum(sizes)
    crcs = [crc32c(data[b - n : b].tobytes()) for n, b in zip(sizes, ends, strict=True)]
    masked = [((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF for c in crcs]
    assert masked_crcs(data, ends - sizes, ends).tolist() == masked


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 19, text, "a", 1) for i, text in enumerate(TEXTS)] + [(None, "no id", "a", 1), (3, "again", "a", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, file string, size int").repartition(4).cache()


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_round_trip(docs, tmp_path, monkeypatch, id_bytes):
    # Small limits give many files and reads.
    monkeypatch.setattr(sequence_files, "READ_BYTES", 40)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    index = write_sequences(docs, f"file://{tmp_path}/records", default_tokenizer(), id_bytes=id_bytes)
    for seed in (None, 1):
        rows = read_sequences(index, seed, id_bytes).collect()
        found = sorted(rows, key=lambda r: r.start)
        assert [r.doc_id for r in found] == [r.doc_id for r in docs.sort("doc_id").collect()]
        assert [r.start for r in found] == [0, *accumulate(r.n_tokens for r in found)][:-1]
        ids = sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in found)
        texts = [(d.doc_id or -1, d.text or "") for d in docs.collect()]
        assert ids == sorted((i, [*tokenizer.encode(t, add_special_tokens=False).ids, 0]) for i, t in texts)
        assert all(len(r.ids) == 4 * r.n_tokens for r in found)
    # The first record, byte by byte.
    first = index.sort("start").first()
    with open(first.file.removeprefix("file://"), "rb") as file:
        file.seek(first.offset)
        record = file.read(first.size)
    assert int.from_bytes(record[:8], "little") == first.size - 16 == id_bytes * first.n_tokens


def test_damage_and_limits(docs, tmp_path):
    index = write_sequences(docs.where("doc_id = 3"), f"file://{tmp_path}/records", default_tokenizer())
    assert write_sequences(docs.limit(0), f"file://{tmp_path}/none", default_tokenizer()).isEmpty()
    place = index.first()
    path = place.file.removeprefix("file://")
    with open(path, "r+b") as file:
        file.seek(place.offset + 12)
        byte = file.read(1)[0]
        file.seek(place.offset + 12)
        file.write(bytes([byte ^ 1]))
    with pytest.raises(Exception, match="payload is damaged"):
        read_sequences(index).collect()
    with pytest.raises(Exception, match="don't fit into 2 bytes"):
        write_sequences(docs, f"file://{tmp_path}/large", default_tokenizer(), end_id=70_000)
