"""The jobs of this package over the text tables of an input folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (ann, archives, contamination, licenses, likelihood, packing, repeats, secrets,
                           toxicity, urlfilter)
from eventlens.session import read_table

# Score from which a document counts as toxic.
TOXIC_SCORE = 0.3

# Filter list for crawled pages: what to keep and drop by host and path.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, for spot checks of embedding quality."""
    vectors = read_table(spark, input_dir, "embeddings")
    return ann.search(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, input_dir, "documents"))


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The training sequence that each piece of every document goes to."""
    return packing.pack_documents(read_table(spark, input_dir, "documents"))


def page_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether the filter list allows or blocks every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return urlfilter.judge_urls(read_table(spark, input_dir, "pages"), rules)


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Credentials in every document, encoded ones included."""
    return secrets.scan_secrets(read_table(spark, input_dir, "documents"))


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to web archives, and list what a reader finds in them."""
    packages = archives.write_archives(read_table(spark, input_dir, "pages"))
    number = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1).try_cast("long").alias(name)
    return archives.read_archives(packages, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return contamination.find_items(read_table(spark, input_dir, "documents"), read_table(spark, input_dir, "benchmark"))


def toxicity_machine(spark: SparkSession, input_dir: str, docs: DataFrame | None = None) -> toxicity.Scorer:
    """The scorer learned from labelled documents; a quarter of all ids is held out to measure it."""
    docs = read_table(spark, input_dir, "documents") if docs is None else docs
    return toxicity.fit(docs, read_table(spark, input_dir, "labels").where(~held_out("doc_id")))


def held_out(id_col: str) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out from training."""
    scored = toxicity.score(read_table(spark, input_dir, "documents"), toxicity_machine(spark, input_dir))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def repeated_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is left of every document without its long repeated passages."""
    return repeats.remove_repeats(read_table(spark, input_dir, "documents"))


def document_likelihoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """How likely each document is under a model of the documents; a tenth of all ids is held out to measure it."""
    test = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = likelihood.likelihoods(read_table(spark, input_dir, "documents"), ~test)
    return scored.select("doc_id", test.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
