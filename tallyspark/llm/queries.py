"""The corpus operators applied to the tables of one extract folder.

Every function takes (spark, folder) and returns one result over the whole
table it reads, with the operator's spans, ids and texts digested into
columns that are easy to store and compare.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    centroids,
    decontamination,
    exact_dedup,
    language_id,
    license_scan,
    line_dedup,
    manifest,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    url_filter,
)
from tallyspark.session import run_folder

#: The tokenizer file that packing uses, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of equal text up to white space, with the one that stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 4-word SimHash fingerprints at most 4 bits apart."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words and benchmark items of ten-word passages they share."""
    found = decontamination.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from the three quarters that are not held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens, a row per piece."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_path(), END_OF_DOCUMENT, SEQUENCE_TOKENS)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in all documents, with a new ledger."""
    found = secret_scan.secret_spans(table(spark, folder, "documents"), run_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = F.concat_ws(",", F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    return found.select("doc_id", *map(count, ["assign", "access", "hex"]), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by a short list of blocked and allowed hosts and paths."""
    rules = spark.sql(f"SELECT * FROM VALUES {', '.join(map(str, URL_RULES))} AS rules(host, path, verdict)")
    return url_filter.judge_urls(table(spark, folder, "pages"), rules)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents."""
    return license_scan.license_notices(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all documents that repeat an earlier line, up to one word."""
    return line_dedup.repeated_lines(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """All documents judged by fixed checks and by rules proven on the labelled ones."""
    return quality_rules.judged_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters after five rounds."""
    found, centres = centroids.clusters(table(spark, folder, "embeddings"), k=40, rounds=5, dims=64, seed=2)
    return centroids.described(found, centres)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents, checked against copies of which a third came back in lower case."""
    docs = table(spark, folder, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    found = manifest.manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], received={"text": text})
    root = manifest.folded(F.col("received_leaf"), F.col("path"))
    found = found.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"), root.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
