"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderstar.llm import block_search, curve_search, languages, licences, minhash, mixing, phrases, pieces, restaurants, shingle_join, token_files, url_rules
from orderstar.session import ensure_checkpoint_dir

#: Sites that are taken or left as a whole.
SITE_RULES = (
    url_rules.site_rule("allow", "org", "/"),
    url_rules.site_rule("block", "example.org", "/es/"),
    url_rules.site_rule("block", "example.org", "/en/1"),
    url_rules.site_rule("allow", "com", "/fr/"),
    url_rules.site_rule("block", "com", "/de/"),
)

TOKENIZER_DIR = "TOKENIZER_DIR"


def _fold(parts: int) -> Column:
    """Part of the documents, by the checksum of their id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page's URL by site rules, then by URL patterns."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, SITE_RULES + url_rules.PAGE_PATTERNS).select(
        "page_id", "host", "path", "rule", "verdict", "pattern")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return licences.scan_licences(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "licences", "licence_sentences", F.size("licence_sentences").alias("n_sentences"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty nearest embeddings of every twentieth id, along shifted curves."""
    return curve_search.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id", "embedding", "id % 20 = 0", 20)


def top_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Exact five best integer inner products of every fiftieth id."""
    return block_search.top_inner_products(_table(spark, folder, "embeddings"), "vec_id", "embedding", "id % 50 = 0", 5)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to seekable files and read a digest of each document back."""
    vocabulary = Path(os.environ[TOKENIZER_DIR], "byte_bpe_50k.json").read_text(encoding="utf-8")
    files = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, folder, "documents"), files, vocabulary, end_id=0)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language mixture of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold(5) == 0)
    model = languages.train_languages(docs.where("not held_out"))
    return languages.identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_shares")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its exact text."""
    model = Path(os.environ[TOKENIZER_DIR], "piece_bpe_32k.model").read_bytes()
    coded = pieces.encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return pieces.decode_pieces(coded, model).select(
        "doc_id", F.size("ids").alias("n_pieces"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"), "ids")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    found = shingle_join.link_near_copies(_table(spark, folder, "documents"), words=3, percent=90)
    return found.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of half as many words again takes of every document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    taken = mixing.pieces_taken(mixed).groupBy(F.col("source").alias("of_source"), F.col("start").alias("of_start")).agg(F.sum("words").alias("taken"))
    about = {s.name: s for s in mixed.sources}
    of_source = lambda field: F.coalesce(*(F.when(F.col("source").eqNullSafe(F.lit(n)), F.lit(getattr(s, field))) for n, s in about.items()), F.lit(0))
    docs = mixed.documents.select("doc_id", "source", "size", "start")
    joined = docs.join(taken, docs.source.eqNullSafe(taken.of_source) & (docs.start == taken.of_start) & (docs["size"] > 0), "left")
    return joined.select("doc_id", "size", of_source("size").cast("long").alias("source_size"), of_source("target").cast("double").alias("target"),
                         F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model scores of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _fold(5) == 1)
    scored = restaurants.score_texts(docs, "not held_out").withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def signature_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to four fifths, and the one that stays of each."""
    return minhash.remove_near_copies(_table(spark, folder, "documents"), words=2, percent=80)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand phrases of each language whose words bind most."""
    return phrases.mine_phrases(_table(spark, folder, "documents").select("text", "lang"))
