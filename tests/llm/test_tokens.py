"""Token ids, texts decoded from them, and token counts against the tokenizers' own libraries."""

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from staysearch.llm import byte_bpe, token_counts

TEXTS = [
    "Hello world, it's  two   spaces \n\n and\tlines \n", None, "", " ", "   ", "a\n  b", "a  b", "  x", "x \x1cy", "a\x85 b",
    "naïve café 中文 𝄞𝄞 ١٢٣ don't WE'LL", "<|endoftext|> is text", "word " * 3000, "y" * 5000, "▁ odd ▁▁mark", " lead", "tail  ",
]


def test_ids_are_those_of_the_whole_text_and_decode_to_it(documents):
    ranks = byte_bpe.ranks_file()
    docs = documents(TEXTS, [(None, "no id"), (1, "same id")])
    coded = byte_bpe.encode(docs, ranks).withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect()
    known = byte_bpe.encoding(ranks)
    expected = [(i, t) for i, t in enumerate(TEXTS, 1)] + [(None, "no id"), (1, "same id")]
    assert sorted(((r.doc_id, r.ids, bytes(r.back)) for r in coded), key=str) == sorted(
        ((i, known.encode_ordinary(t or ""), (t or "").encode()) for i, t in expected), key=str)
    assert byte_bpe.encode(docs.limit(0), ranks).collect() == []


def test_an_unknown_id_is_an_error(spark):
    with pytest.raises(Exception, match="out of bounds"):
        spark.createDataFrame([([1, 60000],)], "ids array<int>").select(byte_bpe.decode(F.col("ids"), byte_bpe.ranks_file())).collect()


def test_counts_are_those_of_a_unigram_tokenizer(documents):
    model = byte_bpe.ranks_file(name="piece_bpe_32k.model")
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        if piece.type == 1 and piece.score < -1e8:
            piece.type = 5  # unused
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = [t for t in TEXTS if len(t or "") < 1000]
    found = documents(texts).select("doc_id", token_counts.token_count(F.col("text"), model).alias("n")).collect()
    assert {r.doc_id: r.n for r in found} == {i: len(library.encode(t or "")) for i, t in enumerate(texts, 1)}


def test_of_equal_paths_the_one_with_the_longer_last_piece_counts():
    counter = token_counts.PieceCounter((("a", -1.0), ("b", -1.0), ("c", -1.0), ("bc", -2.0), ("abc", -3.0)))
    assert counter.count("abc") == 1
    assert counter.count("bcx") == 2 and counter.count("é") == 2
