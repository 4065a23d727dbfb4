"""A training corpus from raw documents, in five stages.

``run`` applies them to the table ``documents`` of a folder.  Each stage reads
the table that the one before wrote, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.llm import bpe, decontamination, secrets, simhash, toxicity
from rechargewatch.llm.queries import BYTE_BPE, read_tokenizer, table
from rechargewatch.plans.workspace import work_dir


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are mostly toxic."""
    index = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), index).score < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id.

    Ids may repeat or be missing, so rows are told apart by their place in
    the table; rows without an id come last.
    """
    row, place = free_name(docs, "row"), free_name(docs, "place")
    rows = docs.withColumn(row, F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.monotonically_increasing_id().alias("place")))
    groups = simhash.near_duplicates(rows, id_col=row, shingle_words=4, max_distance=4)
    copies = groups.where(F.col(row) != F.col("component_id")).select(F.col(row).place.alias(place))
    return rows.withColumn(place, F.col(row).place).join(copies, place, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return docs.where(F.size(decontamination.benchmark_leaks(docs, table(spark, sf_dir, "benchmark"))) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; the documents stay."""
    masked = free_name(docs, "masked")
    rows = docs.withColumn(masked, secrets.mask_secrets(F.col("text")))
    size = F.when(F.col(masked) == F.col("text"), F.col("n_chars")).otherwise(F.length(masked)).cast("long")
    return rows.withColumn("n_chars", size).withColumn("text", F.col(masked)).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, for which decoding gives the text back."""
    ids = bpe.encode_documents(docs, read_tokenizer(BYTE_BPE), decode=True)
    return ids.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, base = table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
