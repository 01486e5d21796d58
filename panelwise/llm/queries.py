"""Jobs over a folder of source tables: each applies one operator to a whole table.

Every job takes a SparkSession and the folder that holds ``documents``, ``labels``,
``benchmark`` and ``embeddings``, and returns a DataFrame with one or more rows per
document or vector.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import (decontamination, exact_dedup, language, licenses, mixing, quality, secrets, sharding,
                           simhash, tokens, toxicity, vector_codes)
from panelwise.llm.frames import keep, read, word_count
from panelwise.sources.tables import table_path

MIXTURE_WEIGHTS = (3, 1, 2)
MIXTURE_BUDGET = 1.5
MIXTURE_REPEATS = 2
GOOD_ENOUGH = 0.3
TOXIC_FROM = 0.7
BASE_SECRETS = ("assign", "access", "hex")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the rows kept back from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mixture of 150 % of the corpus takes of each document, sources weighing 3, 1, 2 in turn."""
    sized = keep(read(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size")), "sizes")
    mixed = mixing.mix_sources(sized, MIXTURE_WEIGHTS, MIXTURE_BUDGET, MIXTURE_REPEATS, size=F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = read(spark, root, "documents")
    model = language.learn_languages(docs.where(~held_out(4, 2)))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "languages")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item's five-word shingles, with the item."""
    return decontamination.contained_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or whose notices it carries."""
    return licenses.scan_licenses(read(spark, root, "documents").select("doc_id", "text")).drop("text")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of passwords, keys and tokens in each document."""
    found = secrets.scan_secrets(read(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_SECRETS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*BASE_SECRETS)), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group that it forms with near copies."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=3, budget=2)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards with equal shares of every source; their row counts differ by one at most."""
    docs = read(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = keep(docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32")), "sizes")
    placed = sharding.interleave(sized, shards=8, text_column="text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def _quality_scores(spark: SparkSession, docs: DataFrame, root: str, key: str = "doc_id",
                    name: str = "doc_id") -> DataFrame:
    """``key`` and score of ``docs``, learned from those whose ``name`` is labelled; each text is read once."""
    table = keep(quality.described(docs, key), "statistics")
    known = (read(spark, root, "labels").where(~held_out(5, 0))
             .select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label")))
    labelled = keep(table.join(known, F.col(name) == F.col("labelled_id")).drop(key, "labelled_id"), "labelled-statistics")
    return table.select(key, quality.fit_quality(labelled, table.columns[1:]).score().alias("score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    scores = _quality_scores(spark, read(spark, root, "documents"), root)
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def poor_documents(spark: SparkSession, docs: DataFrame, root: str, key: str = "doc_id", name: str = "doc_id") -> DataFrame:
    """The values of ``key`` among ``docs`` whose quality score is under the bar; labels go by ``name``."""
    scores = _quality_scores(spark, docs, root, key, name)
    return keep(scores.where(F.col("score") < GOOD_ENOUGH).select(key).distinct(), "poor")


def section_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded as a whole."""
    return tokens.section_tokens(read(spark, root, "documents").select("doc_id", "text")).drop("text")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one of those with equal text stays."""
    return exact_dedup.exact_duplicates(spark, table_path(root, "documents"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Eight-byte code of every usable embedding, with its error, the error of its label and a digest of the codebooks."""
    coded, codebooks = vector_codes.vector_codes(read(spark, root, "embeddings"))
    coded = keep(coded.select("vec_id", "label", "code", "error"), "codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the confirmed toxic ones and unlabelled text."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    judged = read(spark, root, "labels").where(~held_out(3, 1) & F.col("toxic").isin(0, 1))
    prior = judged.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.learn_toxicity(docs, judged.where("toxic = 1").select("doc_id"), prior)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
