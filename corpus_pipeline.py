"""From raw documents to sharded training data, in five stages.

Each stage takes (spark, docs, sf_dir), works on all documents that the
stage before it kept, and returns a DataFrame. ``run`` writes every
stage's result to the shared checkpoint folder and reads it back for the
next one, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm import decontamination, mixing, near_duplicates, quality, sharding
from pantry.session import new_work_dir
from pantry.sources.files import write_table


def _pack(docs: DataFrame) -> DataFrame:
    """doc_id, text and source as they are, and all other columns in one, so that their names don't matter."""
    return docs.select("doc_id", "text", "source", F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text", "source")]).alias("_rest"))


def _unpack(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col(c) if c in ("doc_id", "text", "source") else F.col("_rest")[c].alias(c) for c in columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, model, "_score").where("_score >= 0.5").drop("_score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class: that with the smallest id, or any if none has an id."""
    # The key tells apart different texts that share an id or have none.
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    classes = near_duplicates.near_duplicate_classes(keyed.select(F.col("_key").alias("doc_id"), "text"))
    classes = classes.select(F.col("doc_id").alias("_key"), "class_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    kept = keyed.select("_key", "doc_id").distinct().join(classes, "_key").groupBy("class_id").agg(F.min_by("_key", order).alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    found = decontamination.find_leaks(_pack(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _unpack(found.where(F.size("leaks") == 0), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of the smaller sources until the sources have their target weights; every document stays."""
    return _unpack(mixing.mix(_pack(docs), max_repeats=1.5), docs.columns)


def assign_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its slot there, in place of columns with those names."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("source mixing", mix_sources),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_work_dir(spark, "pipeline"))
    return docs
