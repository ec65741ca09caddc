"""Runnable jobs over the corpus tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.llm import exact_dedup, jaccard_join, license_scan, line_quality, merkle_manifest, near_copies as near, packing, page_text, phrase_mining, piece_encoding, repeated_spans, secret_scan, vector_search


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every text that is the same but for ASCII case."""
    return exact_dedup.mark_copies(read(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts, all spans, and a digest of the three basic kinds' spans."""
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents"))
    basic = [rule.kind for rule in (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)]

    def of(kinds: list[str]) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(kinds))

    return found.select("doc_id",
                        *[F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in basic],
                        F.sha2(secret_scan.span_text(of(basic)), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of at most 2048 tokens: one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learned from the labelled documents that are not held out."""
    docs = read(spark, tables_dir, "documents")
    field = line_quality.train(docs, read(spark, tables_dir, "labels").filter(~held_out()))
    return line_quality.score_documents(docs, field).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_lines", "n_good_lines")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies, and how many different texts are near copies of its own."""
    return jaccard_join.similar_texts(read(spark, tables_dir, "documents"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes; a notice counts when half of it is covered."""
    found = license_scan.find_licenses(read(spark, tables_dir, "documents"))
    quoted = F.filter("spans", lambda span: span["covered"] >= 0.5)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", quoted["label"])).alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max("spans.covered"), F.lit(0.0)))).alias("score"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as sentence pieces, and the text that decoding them gives."""
    vocabulary = piece_encoding.read_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    encoded = piece_encoding.encode_texts(read(spark, tables_dir, "documents"), vocabulary)
    return piece_encoding.decode_ids(encoded, vocabulary).select("doc_id", F.size("ids").alias("n_ids"), "ids", "text")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest of all vectors for every fiftieth, by the inner product of their 256ths."""
    vectors = read(spark, tables_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double"))))
        .alias("embedding"))
    found = vector_search.nearest_vectors(vectors.filter("vec_id % 50 = 0"), vectors)
    return found.withColumn("score", F.col("score").cast("long"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(read(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "blocks")


def without_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that stand in more than one place."""
    found = repeated_spans.repeated_spans(read(spark, tables_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents, checked with every seventh document's length tampered with."""
    def leaf(n_chars: Column) -> Column:
        return merkle_manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = read(spark, tables_dir, "documents").select(
        "doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(tampered, leaf(F.col("n_chars") + 1)).alias("changed"))
    found = merkle_manifest.manifest(leaves, "lang", ["doc_id"])
    root = merkle_manifest.folded(F.coalesce("changed", "leaf"), F.col("proof"))
    return (found.select("doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         root.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return phrase_mining.collocations(read(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of near copies: texts that share 85 percent of their runs of five words."""
    return near.near_copies(read(spark, tables_dir, "documents"))
