"""From raw documents to training tokens.

Each stage takes the session, the documents that the stage before kept and the
folder of input tables, and returns documents again; the last returns tokens.
Between stages the documents are written and read back, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import bpe, language_id, mixing, secret_scan, simhash
from starhouse.session import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, and label the rest that have no label.

    Without any label there is nothing to learn from, and every document stays.
    """
    dictionaries = language_id.learn_dictionaries(docs)
    if not dictionaries:
        return docs.select(*COLUMNS)
    found = language_id.identify(spark, dictionaries, F.col("text"))
    return (docs.withColumn("_found", found).where("_found.accepted")
            .withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Documents without an id come last in their group, and the same id sorts by a hash of the text.
    Rows that repeat an id with the same text are copies too; those with another
    text of another group stay.
    """
    # Rows that share this key have the same text and so the same group.
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("text"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = groups.select(F.col("component_id").alias("_key")).distinct()
    return docs.withColumn("_key", key).join(first, "_key").dropDuplicates(["_key"]).select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts; no document goes."""
    return (docs.withColumn("text", secret_scan.redact(F.col("text")))
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their sources' weights, as whole texts and once for each epoch.

    A document that only partly fits its source's budget is taken if half of it does.
    """
    mixed = mixing.mix(docs)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers."""
    ranks = bpe.read_ranks(bpe.vocabulary_path())
    return (docs.withColumn("ids", bpe.encode(spark, ranks, F.col("text")))
            .select("doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens")))


STAGES = [
    ("languages", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
