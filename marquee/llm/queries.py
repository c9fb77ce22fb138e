"""One function per corpus job: takes a session and the folder of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bloom_lm, chat, mixing, neighbours, ngram_join, pieces, quality_model, quality_rules, secret_scan, topk_index, url_rules

URL_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with sources weighted 5, 2, 1 in turn takes each document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, as counts, a digest and spans."""
    return secret_scan.scan(_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the allow and block rules on every page's URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge(pages, spark.sql(URL_RULES)).drop("url")


def judge_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures, and whether it lies within its group's limits."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def _fold(modulus: int) -> Column:
    """The remainder that deals rows into folds; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every text under a model of six sevenths of them."""
    return bloom_lm.score(_table(spark, folder, "documents"), _fold(7) == 2)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each text is good, learnt from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents").select("doc_id", (_fold(3) == 1).alias("held_out"), "text")
    ranking = quality_model.learnt(docs.where("NOT held_out"), _table(spark, folder, "labels"))
    return docs.select("doc_id", "held_out", ranking.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def join_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by an 85 percent overlap of their four-word passages."""
    return ngram_join.similar(_table(spark, folder, "documents"), width=4, percent=85).drop("row_key", "component")


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def search_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of highest inner product with every hundredth vector."""
    return topk_index.top(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def rotate_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training text from each participant's point of view."""
    return chat.perspectives(_table(spark, folder, "conversations"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as the ids of its SentencePiece pieces."""
    model = pieces.load_model(os.environ["TOKENIZER_DIR"])
    return pieces.encode(_table(spark, folder, "documents"), model).select("doc_id", F.size("ids").alias("n_tokens"), "ids")
