"""Queries that apply the text and vector operators to whole tables.

Each takes the session and the folder that holds the tables.  Labels and
languages are learnt from four of five documents, by a checksum of their id,
so that the fifth can measure the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.llm import bpe, collocations, decontamination, fragments, language, licenses, ranking, secrets, simhash, substrings, token_files, toxicity, vectors
from rechargewatch.plans.workspace import work_dir

BYTE_BPE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"
END_ID = 2


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def read_tokenizer(name: str) -> bytes:
    """A file of the tokenizer folder, which the environment names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts, all spans, and a digest of the spans
    of the three kinds that have no checksum."""
    spans = table(spark, base_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s.kind.isin("assign", "access", "hex"))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token files of all documents and describe each document from them."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, base_dir, "documents"), path, read_tokenizer(WORD_BPE).decode(), END_ID)
    docs = token_files.read_token_files(spark, path)
    return docs.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def simhash_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, base_dir, "documents"), shingle_words=4, max_distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents not held out."""
    docs = table(spark, base_dir, "documents")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    ids = bpe.encode_documents(table(spark, base_dir, "documents"), read_tokenizer(BYTE_BPE), decode=True)
    return ids.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels not held out."""
    docs = table(spark, base_dir, "documents")
    labels = table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    index = toxicity.fit_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), index).alias("found"))
    score = F.col("found.score")
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.col("found.neighbours").alias("nearest_examples"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place."""
    docs = table(spark, base_dir, "documents")
    found = decontamination.benchmark_leaks(docs, table(spark, base_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    found = substrings.remove_repeated_passages(table(spark, base_dir, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def vector_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    found = vectors.similar_vectors(table(spark, base_dir, "embeddings"), cosine=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named in every document, and the places of common phrases."""
    words = table(spark, base_dir, "documents").select("doc_id", licenses.spaced_words(F.col("text")).alias("words"))
    places = [licenses.phrase_places(F.col("words"), phrase).alias(label) for phrase, label in licenses.PHRASES.items()]
    found = words.select("doc_id", (licenses.count_spaces(F.col("words")) - 1).alias("n_words"), *places, licenses.detect(F.col("words")).alias("found"))
    labels = list(licenses.PHRASES.values())
    held = F.array_compact(F.array(*[F.when(F.col(f"`{x}`").isNotNull(), x) for x in labels]))
    return found.select(
        "doc_id",
        "n_words",
        sum((F.coalesce(F.col(f"`{x}`.n"), F.lit(0)) for x in labels), F.lit(0)).cast("long").alias("n_base"),
        F.least(*[F.col(f"`{x}`.first") for x in labels]).alias("first_word"),
        F.greatest(*[F.col(f"`{x}`.last") for x in labels]).alias("last_word"),
        F.array_join(F.array_sort(held), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(held, F.col("found.labels"))), ",").alias("labels"),
        F.when(F.size(held) > 0, F.greatest(F.col("found.score"), F.lit(0.9))).otherwise(F.col("found.score")).alias("score"),
    )


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, base_dir, "documents"))


def fragment_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document by forced boundaries, and the text they
    decode to, as digests."""
    found = fragments.encode_documents(table(spark, base_dir, "documents"), read_tokenizer(WORD_BPE).decode())
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranking.search(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), top=50)
