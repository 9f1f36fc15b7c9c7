"""The corpus operators applied to a folder of tables; each job takes ``(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.llm import ann, byte_bpe, collocations, exact_dedup, language_id, near_dedup, packing, sharding, span_dedup, toxicity, url_filter, warc
from regiopanel.sources import tables

URL_RULES = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.mark_duplicates(tables.load(spark, source_dir, "documents"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host and path with the rule that decides whether its URL is blocked."""
    pages = tables.load(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; by default the folder in TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = byte_bpe.Tokenizer(spark, path)
    docs = tables.load(spark, source_dir, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score; rows marked ``held_out`` gave the model no labels."""
    docs = tables.load(spark, source_dir, "documents").select("doc_id", "text")
    labels = tables.load(spark, source_dir, "labels")
    model = toxicity.train_from_labels(docs, labels, ~toxicity.held_out(F.col("doc_id")))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                         model.score(toxicity.word_features(F.col("text"))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def balanced_shards(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard, with equal texts together and the shards' bytes nearly equal."""
    text = F.coalesce("text", F.lit(""))
    docs = tables.load(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("group"))
    return sharding.shard_by_bytes(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The nearest other vectors of every fiftieth embedding."""
    vectors = ann.usable(tables.load(spark, source_dir, "embeddings"), "vec_id", "embedding")
    return ann.search(ann.build_index(vectors, k), vectors.filter("id % 50 = 0"), k)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: its digest and whether it revisits another page."""
    index = warc.write_archives(tables.load(spark, source_dir, "pages"), warc.new_folder(spark))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, source_dir: str, capacity: int = 8192) -> DataFrame:
    """Every document's place in sequences of ``capacity`` bytes that never repeat a source or a text."""
    docs = tables.load(spark, source_dir, "documents").select(
        "doc_id", "source", F.octet_length("text").alias("length"), F.md5(exact_dedup.normalised(F.col("text"))).alias("cluster"))
    return packing.pack(docs, capacity)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of word shingles and the component of near copies it belongs to."""
    return near_dedup.similar_documents(tables.load(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur elsewhere."""
    cut = span_dedup.remove_repeats(tables.load(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s.b - s.a)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of two to four words that keep together most, for each language."""
    return collocations.collocations(tables.load(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's main language and its share; labels of ``held_out`` rows taught the model nothing."""
    docs = tables.load(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = toxicity.held_out(F.col("doc_id"))
    model = language_id.train(docs.filter(~held_out))
    return model.predict(docs.select("doc_id", "text", held_out.alias("held_out"))).select("doc_id", "held_out", "lang_pred", "score")
