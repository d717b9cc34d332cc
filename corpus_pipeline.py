"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last returns the packed pieces. Results are written
between stages, so a lost executor never sets the work back beyond one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.jaccard_join import similar_documents
from flightdeck.llm.language_id import keep_identified, train_language_models
from flightdeck.llm.packing import pack_documents
from flightdeck.llm.repeated_passages import remove_passages, repeated_passages
from flightdeck.session import work_path
from flightdeck.sources.tables import read_table


# Rows that a Python worker gets at once; whole texts may be long.
TEXTS_PER_BATCH = 1_000


def _limit_batches(spark: SparkSession) -> None:
    """Lowers the session's rows per Arrow batch, which bounds the memory of the text stages."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXTS_PER_BATCH:
        spark.conf.set(key, str(TEXTS_PER_BATCH))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that no language of the labelled ones explains, and those without a letter.

    If no document is labelled, there is nothing to compare with, and all with a letter stay.
    """
    _limit_batches(spark)
    models = train_language_models(docs)
    if models is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return keep_identified(docs, models)


def _repeated_ids(docs: DataFrame) -> DataFrame:
    """Ids that several rows have; as a rule there is none."""
    return docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of least id of each group of near duplicates; rows of equal id and text count as one document.

    Of different texts with the same id, none is lost. A row without an id
    cannot stand for a group and stays.
    """
    _limit_batches(spark)
    kept = docs.join(similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi") \
        .select(*docs.columns)
    repeated = _repeated_ids(docs)
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
            kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))
    return kept.union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document also holds; all documents stay, and those that share an id stay whole."""
    _limit_batches(spark)
    repeated = _repeated_ids(docs)
    whole = None
    if not repeated.isEmpty():
        whole = docs.join(repeated, "doc_id", "left_semi").select(*docs.columns)
        docs = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    cut = remove_passages(docs, repeated_passages(docs))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut if whole is None else cut.union(whole)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    _limit_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages in order to the documents of a folder and returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
