import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinelake.llm.token_ids import Encoder, document_index, pack, unpack, write_token_ids
from tests.llm.corpus import ODD, crowded, frame, words


def path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("bits", [1, 3, 8, 11, 16, 17, 31, 32])
def test_any_stretch_unpacks(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 101, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) <= -(-len(ids) // 8) * bits
    for a, b in ((0, 101), (0, 0), (8, 16), (13, 14), (50, 101)):
        assert (unpack(packed, bits, a, b) == ids[a:b]).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    draw = random.Random(4)
    glue = [" ", "  ", "\n", " \n ", "\t", " ", "　 ", ". ", "'s ", "!!\n\n", "é ", "\u0085 ", "1 2", "中 文 "]
    texts = [t for t in ODD if t is not None] + ["".join(w + draw.choice(glue) for w in words(draw, 60)) for _ in range(300)] 
    texts += ["<|endoftext|> x", "x <|endoftext|> y", "x  <|endoftext|>  y\n<|endoftext|><|endoftext|>z <|endoftext"]
    whole = Tokenizer.from_file(path(name))
    ids, counts = Encoder(open(path(name), encoding="utf-8").read()).encode(pa.array(texts).slice(3))
    want = [e.ids for e in whole.encode_batch(texts[3:], add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_index_read_back_from_files(spark):
    draw = random.Random(6)
    rows = [(i * 3, " ".join(words(draw, draw.randint(0, 40)))) for i in range(500)] + [(1000 * 7 + i, t) for i, t in enumerate(ODD)]
    draw.shuffle(rows)
    stored = spark.read.parquet(write_token_ids(crowded(frame(spark, rows)).repartition(6), path()))
    found = sorted(map(tuple, document_index(stored).collect()))
    tokenizer, start, want = Tokenizer.from_file(path()), 0, []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == want


def test_no_rows_and_missing_ids(spark):
    assert document_index(spark.read.parquet(write_token_ids(frame(spark, []), path()))).count() == 0
    stored = spark.read.parquet(write_token_ids(frame(spark, [(None, "a"), (1, None), (1, None)]), path()))
    assert sorted(tuple(r)[:3] for r in document_index(stored).collect() if r.doc_id) == [(1, 0, 1), (1, 1, 1)]
