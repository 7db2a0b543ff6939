import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlake.llm import pieces, queries

sentencepiece = pytest.importorskip("sentencepiece")

BITS = ["a", "the", "ing", " ", "  ", "\n", "é", "日本", "😀", "▁", "<s>", "<0x0A>", "12", "\x00", "ß", "\t", "ab" * 120,
        "�", "é", "ｶﾞ", "①", "ﬁ", "　", "㍿", "​"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.FILE))


@pytest.fixture(scope="module")
def mine():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.FILE), "rb") as file:
        return pieces.Pieces(file.read())


def texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(BITS, k=rng.randint(0, 14))) for _ in range(n)]


def test_ids_text_and_byte_spans_equal_the_library(library, mine):
    for text in ["", "word " * 300_000 + "end", *texts(1, 3000)]:
        ids, ends = mine.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert mine.decode(ids.tolist()) == library.decode(ids.tolist())
        assert ends[-1] == len(text.encode()) and (np.diff(ends) >= 0).all()
    for text in texts(2, 300):
        found = library.encode(text, return_type="proto").pieces
        assert [p.end for p in found] == mine.encode(text)[1][1:-1].tolist()


def test_broken_byte_pieces_decode_like_the_library(library, mine):
    rng = random.Random(3)
    for _ in range(2000):
        ids = [rng.randrange(32000) if rng.random() < 0.5 else rng.randrange(260) for _ in range(rng.randint(0, 8))]
        assert mine.decode(ids) == library.decode(ids)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_compiled_maps_normalize_and_align_like_the_library(rule, squeeze):
    from sentencepiece import sentencepiece_model_pb2

    theirs = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True,
                                                   remove_extra_whitespaces=squeeze)
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(theirs.serialized_model_proto())
    normalize = pieces.Normalizer(spec.normalizer_spec.precompiled_charsmap, True, squeeze)
    for text in texts(4, 2000):
        normalized, offsets = theirs.normalize(text, with_offsets=True)
        got, starts = normalize(text)
        assert got == normalized
        assert [len(text.encode()[:k].decode()) for k in starts] == list(offsets)


def test_tables_with_odd_rows(spark, odd_docs, library):
    got = pieces.encode(odd_docs).select("doc_id", "lang", "source", "ids", "piece_ends",
                                         pieces.digest("ids").alias("digest")).collect()
    want = [(r["doc_id"], library.encode(r["text"] or "", add_bos=True, add_eos=True)) for r in odd_docs.collect()]
    assert sorted((r["doc_id"] or 0, r["ids"]) for r in got) == sorted((k or 0, ids) for k, ids in want)
    assert all(r["digest"] == hashlib.sha256(np.array(r["ids"], "<u4").tobytes()).hexdigest() for r in got)
    assert all(len(r["ids"]) == len(r["piece_ends"]) for r in got)
    assert pieces.encode(odd_docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="ids"):
        pieces.encode(odd_docs.withColumn("ids", F.lit(1)))


def test_digests_of_a_whole_table(spark, odd_docs, library, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.piece_digests(spark, str(tmp_path)).collect()}
    for row in odd_docs.collect():
        text = row["text"] or ""
        assert got[row["doc_id"]]["n_tokens"] == len(library.encode(text)) + 2
        assert got[row["doc_id"]]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert got[row["doc_id"]]["n_bytes"] == len(text.encode())
