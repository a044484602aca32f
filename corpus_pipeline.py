"""From raw documents to token ids: languages, near copies, a source mix, and pieces.

Each stage takes ``(spark, docs, folder)`` with the columns of the documents table and returns what the next one
works on; the last returns ids. ``run`` applies all of them and keeps every step as Parquet in the session's
shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderstar.llm import languages, mixing, pieces, shingle_join
from orderstar.session import ensure_checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the main language of each text, learned from all labelled rows.

    Texts that are null or have no letter go. Without any labelled row nothing can be told, and no text stays.
    """
    found = languages.identify_languages(docs, languages.train_languages(docs))
    return found.where(F.col("lang_pred") != languages.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (five-word shingles, similarity 0.8).

    Documents without a copy stay. Exact repeats of a row stay once. Rows without an id are documents of their own and
    give way to those with one.
    """
    numbered = docs.withColumn("number", F.xxhash64("doc_id", "text"))
    found = shingle_join.link_near_copies(numbered, id_col="number", words=5, percent=80).select(F.col("id").alias("number"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")
    first = (numbered.select("number", "doc_id").distinct().join(found.distinct(), "number")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first.number"))
    kept = numbered.join(first, "number", "left_semi")
    return (kept.withColumn("nth", F.expr("row_number() over (partition by number, doc_id, hash(text) order by n_chars)"))
            .where("nth = 1").select(docs.columns))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights; a row is one piece of a document as often as the mix takes it."""
    return mixing.mixed_documents(mixing.mix_sources(docs)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every text, with its document, language and source."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return pieces.encode_pieces(docs.select("doc_id", "lang", "source", "text"), model).drop("text")


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_copy),
    ("source mix", mix_by_weight),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    kept = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{kept}/{number}")
        docs = spark.read.parquet(f"{kept}/{number}")
    return docs
