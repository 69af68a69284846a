import random
import struct
import zlib
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from cartlake.errors import CartlakeError
from cartlake.llm import token_records, tokenizing
from cartlake.llm.tokenizing import Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, token_ids, unpack

WORD_BPE = "word_bpe_49k.json"


def write(spark, output_dir, rows):
    vocabulary = Vocabulary.load(spark, WORD_BPE, end_id=1)
    token_records.write_records(documents(spark, rows), vocabulary, str(output_dir))
    return sorted((output_dir / "shards").glob("*.records"))


def encode(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_chunked_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED", 500)
    fragments = [
        *"    \n\t\r\x0b\x1c\x85 　́'.,!#)aZs7éΣ世😀",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(7)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5000)]
    vocabulary = Vocabulary.load(spark, name, end_id=2)
    for batch in (
        texts[:100],
        texts,
        EDGE_CASE_TEXTS[1:],
        [""],
        [prose(1, 900, "ka É ß 世 ΟΣ")],
    ):
        assert encode(vocabulary, batch) == [token_ids(name, text, 2) for text in batch]


def test_encodes_full_text_when_tokens_can_span_spaces(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 70_000}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(",")
    tokenizer.save(str(tmp_path / "phrases.json"))
    vocabulary = Vocabulary.load(spark, "phrases.json", end_id=9, folder=str(tmp_path))
    token_records.write_records(
        documents(spark, [(1, "a b,c")]), vocabulary, str(tmp_path)
    )
    assert unpack(token_records.read_records(spark, str(tmp_path)).first().ids) == [
        70_000,
        0,
        9,
    ]


def test_records_round_trip_in_id_order_across_shards(spark, tmp_path, at_scale):
    output_dir = tmp_path / "with space%20"
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(60)), prose(1, 50_000)]
    rows = [
        *zip(range(-5, 1000, 7), texts),
        (2000, "twice"),
        (2000, "twice"),
        (None, "last"),
    ]
    assert len(write(spark, output_dir, random.Random(1).sample(rows, len(rows)))) > 1

    ids = [token_ids(WORD_BPE, text, 1) for _, text in rows]
    expected = list(
        zip([doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids)
    )
    actual = (
        token_records.read_records(spark, str(output_dir)).orderBy("start").collect()
    )
    assert [(row.doc_id, row.start, unpack(row.ids)) for row in actual] == expected

    first_shuffle, repeated_shuffle, other_shuffle = (
        list(
            map(
                tuple,
                token_records.read_shuffled(spark, str(output_dir), n)
                .drop("draw")
                .collect(),
            )
        )
        for n in (1, 1, 2)
    )
    assert first_shuffle == repeated_shuffle != other_shuffle
    assert sorted(first_shuffle, key=repr) == sorted(
        ((row.doc_id, row.ids) for row in actual), key=repr
    )


def test_record_framing_matches_documented_format(spark, tmp_path):
    def compute_masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack("<I", (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32)

    (shard,) = write(spark, tmp_path, [(7, "")])
    payload = struct.pack("<qBBH", 7, 1, 2, 1)
    length = struct.pack("<Q", 12)
    assert shard.read_bytes() == length + compute_masked_crc(
        length
    ) + payload + compute_masked_crc(payload)


@pytest.mark.parametrize("place", [0, 25, None])
def test_detects_corrupt_records(spark, tmp_path, place):
    (shard,) = write(spark, tmp_path, [(1, prose(1))])
    # Corrupt the shard by truncating it or flipping a bit in the length header or payload.
    data = bytearray(shard.read_bytes())
    if place is None:
        del data[-9:]
    else:
        data[place] ^= 1
    shard.write_bytes(data)
    with pytest.raises(PythonException, match="CorruptRecord"):
        token_records.read_records(spark, str(tmp_path)).collect()


def test_ignores_uncommitted_shards_and_refuses_to_overwrite_output(spark, tmp_path):
    (shard,) = write(spark, tmp_path, [(1, "a")])
    shard.with_name("00000000-lost.records").write_bytes(shard.read_bytes()[:5])
    with pytest.raises(CartlakeError, match="already holds records"):
        write(spark, tmp_path, [(2, "b")])
    assert [
        row.doc_id for row in token_records.read_records(spark, str(tmp_path)).collect()
    ] == [1]
