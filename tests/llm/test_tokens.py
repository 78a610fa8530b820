import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import AddedToken, Tokenizer

from jobsignal.llm import packing, token_files
from jobsignal.llm.encoding import IDS, UnitIds, encode, tokenizer_spec


@pytest.fixture(scope="module")
def spec():
    return tokenizer_spec()


@pytest.fixture(scope="module")
def plain(spec):
    tokenizer = Tokenizer.from_str(spec)
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype=IDS)


def test_units_encode_like_the_whole_text(spec, plain, texts):
    rng, units = random.Random(0), UnitIds(spec, room=8_000)
    signs = " \n\t\r'sabctre1290.,!?\x85\xa0 　​\x1c᠎éß漢字😀<|>_²Ⅷ\x00\x7f\xad"
    random_texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(3000)]
    for text in [*random_texts, *[t or "" for t in texts]]:
        assert encode(text, units) == plain(text).tobytes()
    assert units.room >= 0 and len(units) <= 50


@pytest.mark.parametrize("flags", [{}, {"lstrip": True}, {"rstrip": True}, {"single_word": True}])
def test_added_tokens_match_inside_texts(spec, flags):
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.add_tokens([AddedToken("<|end", normalized=False, **flags), AddedToken("<|endofline|>", normalized=False)])
    rng, units = random.Random(0), UnitIds(tokenizer.to_str())
    parts = ["<|endoftext|>", "<|endofline|>", "<|end", "<|", "|>", " ", "  ", "\n", "a", "é", "'s", "1"]
    for text in ["<|endoftext|>", "a <|endoftext|> b", *("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000))]:
        assert encode(text, units) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=IDS).tobytes()
    assert encode("<|endoftext|>", units) == np.array([50256], dtype=IDS).tobytes()


def test_other_tokenizers_encode_whole_texts(texts):
    other = tokenizer_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer, units = Tokenizer.from_str(other), UnitIds(other)
    for text in ["Two  WORDS it's 2026", *[t or "" for t in texts[:20]]]:
        assert encode(text, units) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=IDS).tobytes()


def test_stores_that_python_cannot_write_to_fail_at_once(docs, spec):
    with pytest.raises(ValueError, match="dbfs"):
        token_files.write_token_files(docs, "dbfs:/tokens", spec)
    store, path = token_files.open_store("s3a://bucket/tokens?region=eu-west-1")
    assert (store.type_name, path) == ("s3", "bucket/tokens")


def test_round_trip_through_files(docs, texts, spec, plain):
    start, expected = 0, []
    for k, text in enumerate(texts):
        ids = np.append(plain(text), np.array([0], IDS))
        expected.append((k, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_file_round_trip(docs, spec).collect())) == expected


def test_single_documents_and_damage(tmp_path):
    uri = (tmp_path / "tokens.zst").as_uri()
    writer = token_files.TokenFileWriter(uri)
    documents = {5: [1, 2, 3], 9: [], 12: [70000] * 5000}
    for doc_id, ids in documents.items():
        writer.add(doc_id, np.array(ids, IDS).tobytes())
    writer.close()
    file = token_files.TokenFile(uri)
    assert {int(d): file.ids(k).tolist() for k, d in enumerate(file.doc_ids)} == documents
    data = bytearray((tmp_path / "tokens.zst").read_bytes())
    assert zstandard.ZstdDecompressor().stream_reader(bytes(data), read_across_frames=True).read(12) == np.array([1, 2, 3], IDS).tobytes()
    data[int(file.starts[3]) - 1] ^= 1  # in the checksum of the last document
    (tmp_path / "damaged.zst").write_bytes(data)
    damaged = token_files.TokenFile((tmp_path / "damaged.zst").as_uri())
    assert damaged.ids(0).tolist() == [1, 2, 3]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        damaged.ids(2)


def check_packing(rows, capacity):
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values(), default=0) <= capacity
    return len(used)


@pytest.mark.parametrize("group_size", [50_000, 20])
def test_every_token_gets_one_place(docs, texts, spec, plain, group_size):
    rows = packing.pack_documents(docs, spec, capacity=512, group_size=group_size).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert (r.piece, r.start) == found.get(r.doc_id, (0, 0))
        assert r.length == 512 or r.piece == 0
        ids = np.append(plain(texts[r.doc_id]), np.array([2], IDS))[r.start : r.start + r.length]
        assert (len(ids), zlib.crc32(ids.tobytes())) == (r.length, r.ids_crc32)
        found[r.doc_id] = (r.piece + 1, r.start + r.length)
    assert {k: n for k, (_, n) in found.items()} == {k: len(plain(t)) + 1 for k, t in enumerate(texts)}
    assert check_packing(rows, 512) <= 1.02 * sum(r.length for r in rows) / 512 + 1


def test_bounds_hold_and_certify():
    rng = np.random.default_rng(0)
    for _ in range(100):
        lengths = rng.integers(rng.integers(1, 60), 100, rng.integers(1, 80))
        bins, offsets, free = packing.best_fit_decreasing(lengths, 100)
        assert packing.fewest_sequences(lengths, 100) <= len(free)
        assert (np.bincount(bins, lengths) + free == 100).all()
    assert packing.fewest_sequences(np.array([51] * 7), 100) == 7
    assert packing.fewest_sequences(np.array([34] * 8), 100) == 4


def test_groups_exchange_while_it_saves_sequences(spark):
    two = np.random.default_rng(0).integers(21, 40, (60, 2))
    lengths = np.hstack([two, 100 - two.sum(1, keepdims=True)]).ravel().tolist()
    pieces = spark.createDataFrame(list(enumerate(lengths)), "uid long, length long")
    rows = packing.pack_pieces(pieces, capacity=100, group_size=90).collect()
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + lengths[r.uid]
    assert sorted(r.uid for r in rows) == list(range(len(lengths)))
    assert max(used.values()) <= 100
    assert len(used) <= 63  # 64 if both groups keep their first packing


def test_more_groups_need_hardly_more_rounds(spark, monkeypatch):
    rounds, stored = [], packing.stored
    monkeypatch.setattr(packing, "stored", lambda df, purpose: rounds.append(purpose) or stored(df, purpose))
    needed = []
    for groups in (5, 40):
        rounds.clear()
        lengths = np.clip(np.random.default_rng(groups).lognormal(6, 0.8, 1000 * groups).astype(int) % 1024, 1, 1023).tolist()
        rows = packing.pack_pieces(spark.createDataFrame(list(enumerate(lengths)), "uid long, length long"), 1024, 1000).collect()
        assert sorted(r.uid for r in rows) == list(range(len(lengths)))
        assert len({r.sequence_id for r in rows}) <= 1.01 * packing.fewest_sequences(np.array(lengths), 1024) + 1
        needed.append(len(rounds))
    assert needed[1] <= needed[0] + 4


def test_odd_rows(odd_docs, no_docs, spec):
    assert token_files.token_file_round_trip(no_docs, spec).count() == packing.pack_documents(no_docs, spec).count() == 0
    read = token_files.token_file_round_trip(odd_docs, spec).collect()
    packed = packing.pack_documents(odd_docs, spec).collect()
    assert sorted(map(str, (r.doc_id for r in read))) == sorted(map(str, (r.doc_id for r in packed))) == ["7", "7", "8", "None", "None"]
    assert check_packing(packed, 1024) == 1
