"""The corpus operations on landed tables: one function per job, each over its whole tables.

Every job takes the session and the folder of the tables, and returns one row
per document, page or query.  Long results such as spans or token ids are
given as counts and digests; the operations themselves return them in full.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from staysearch.llm import byte_bpe, chat_format, collocations, decontamination, license_notices, line_dedup, personal_data, quality, simhash
from staysearch.llm import token_counts as pieces
from staysearch.llm import vector_search, whitening
from staysearch.sources.tables import read_table

#: Share of labelled documents kept from training, as one in so many.
HELD_OUT = 5
#: Every so many-th vector is a query.
QUERY_EVERY = 50
#: Vector components are whitened as whole numbers of this fineness, moved by VECTOR_OFFSET.
WHITENING_STEPS, VECTOR_OFFSET = 1024, 100_000
PIECES_FILE = "piece_bpe_32k.model"


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the spans of fixed form, and all spans."""
    return personal_data.find_personal_data(read_table(spark, tables, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans", "n_id")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches among all vectors for every vector whose id is divisible by QUERY_EVERY."""
    vectors = read_table(spark, tables, "embeddings").select(
        "vec_id", vector_search.quantize(F.col("embedding")).alias("components"))
    return vector_search.nearest(vectors, F.col("vec_id") % QUERY_EVERY == 0)


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that earlier ones have, and how many it had and lost."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables, "documents"))


def license_notices_found(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that every document names or whose notice it holds."""
    return license_notices.find_notices(read_table(spark, tables, "documents"))


def held_out(doc_id: Column) -> Column:
    """Documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT == 0


def train_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    return quality.train(docs, labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; those kept from training are marked."""
    docs = read_table(spark, tables, "documents")
    model = train_quality(docs, read_table(spark, tables, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.REJECT_BELOW).cast("int"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document: how many words they cover, and a digest of the items."""
    found = decontamination.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, and the group of near copies that it belongs to."""
    return simhash.simhash_components(read_table(spark, tables, "documents"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Unigram tokens of every document."""
    model = byte_bpe.ranks_file(name=PIECES_FILE)
    return read_table(spark, tables, "documents").select(
        "doc_id", pieces.token_count(F.col("text"), model).alias("n_tokens"))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of token ids as little-endian 32-bit numbers."""

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        numbers, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
        return pa.array([hashlib.sha256(numbers[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())

    return digest(ids)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text that they decode to, as digests."""
    ranks = byte_bpe.ranks_file()
    return byte_bpe.encode(read_table(spark, tables, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Every conversation as formatted text, told by what can be read back from it: its turns, and the text to learn."""
    text, back = chat_format.formatted(F.col("segments")), chat_format.read_turns(F.col("formatted"))
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chat_format.format_conversations(turns)
            .select("conv_id", "problem", text.alias("formatted"), chat_format.learned_text(F.col("segments")).alias("learned"))
            .select("*", back.alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "problem"))


def phrases_of_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return collocations.mine_phrases(read_table(spark, tables, "documents"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector along the main directions of all vectors, each with unit variance."""
    vectors = read_table(spark, tables, "embeddings").select(
        "vec_id", F.transform(vector_search.quantize(F.col("embedding"), WHITENING_STEPS), lambda x: x + VECTOR_OFFSET).alias("components"))
    return whitening.whiten(vectors)
