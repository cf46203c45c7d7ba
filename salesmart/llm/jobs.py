"""Entry points: apply each operator to the tables below a data root.

Every job takes ``(spark, root)`` and returns one row per document (or per
piece or page) with checksums in place of long texts and id arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (contamination, content_sort, hard_negatives, licenses, near_duplicates, packing,
                           personal_data, quality, repeated_passages, sentencepieces, token_alignment, token_files, url_filter)
from salesmart.llm.encoding import tokenizer_path
from salesmart.llm.storage import settle
from salesmart.session import new_run_dir

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def encode_pieces_job(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and a checksum of the text decoded from them."""
    model = tokenizer_path(name=sentencepieces.PIECE_MODEL)
    encoded = sentencepieces.encode_documents(read_table(spark, root, "documents"), model)
    return sentencepieces.decode_documents(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
        F.sha2("text", 256).alias("text_sha256"))


def pack_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    docs = read_table(spark, root, "documents")
    pieces = settle(packing.encode_pieces(docs, tokenizer_path()), "packing")
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates: which document stays for each text."""
    return content_sort.exact_duplicates(read_table(spark, root, "documents"))


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token-id files and report every document as read back from them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer_path())
    documents = token_files.read_token_files(spark, path).select(
        "doc_id", "part", "segment", "start_in_segment", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return documents.join(token_files.segment_starts(spark, path), ["part", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("start_in_segment")).alias("start"),
        "n_tokens", "ids_crc32")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a checksum of the rest."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates, linked where 85% of three-word shingles are shared."""
    docs = read_table(spark, root, "documents")
    return near_duplicates.near_duplicates(docs, shingle_words=3, percent=85)


def judge_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality.judge_quality(read_table(spark, root, "documents"))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and checksum of strict finds, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("base_spans"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document, and how much of a licence notice it holds."""
    found = licenses.find_licenses(read_table(spark, root, "documents"))
    starts = F.transform("phrases", lambda p: p.start)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base, notices = (F.transform(c, lambda x: x.label) for c in ("phrases", "notices"))
    share = F.coalesce(F.array_max(F.transform("notices", lambda n: n.share)), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, notices)).alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(share).alias("score"))


def filter_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Block or allow every page by URL rules and by the aliases it declares."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.filter_urls(read_table(spark, root, "pages"), rules)


def align_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    return token_alignment.align_tokens(
        read_table(spark, root, "documents"), tokenizer_path(name=token_alignment.BYTE_TOKENIZER),
        tokenizer_path(name=sentencepieces.PIECE_MODEL))


def benchmark_text_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = contamination.find_benchmark_text(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def hard_negatives_job(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, scored on components in steps of 1/256.

    The labels of a seventh of the rows are moved on by one, which gives each
    label rows that lie among those of another.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, root, "embeddings").where(finite).select(
        "vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
