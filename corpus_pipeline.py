"""From raw documents to token ids: judge, drop near copies, decontaminate, mask personal data, encode.

Every stage is a function of (spark, docs, tables) that returns a DataFrame, which is written as Parquet and read again
as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grist.llm.byte_bpe import encode_documents, read_ranks
from grist.llm.decontamination import without_items
from grist.llm.ngram_join import ngram_components
from grist.llm.personal_data import mask_personal_data
from grist.llm.quality import kept_documents
from grist.llm.scratch import BATCH_BYTES, BATCH_SIZE, discard, written
from grist.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source.

    Being the first stage, it sets the size of batches for the session, and so for all later stages.
    """
    spark.conf.set(BATCH_SIZE, str(BATCH_BYTES))
    return kept_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies, and every document without one."""
    copies = ngram_components(docs).where("component_id <> doc_id").select("doc_id")
    # written first, so that Spark knows how small it is and need not shuffle the texts
    return docs.join(written(copies, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def cut_out_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages of the benchmark."""
    return without_items(docs, spark.read.parquet(table_path(tables, "benchmark")))


def mask_identifiers(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with e-mail and IP addresses, card and phone numbers masked."""
    return mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with their token ids."""
    return encode_documents(docs, read_ranks())


STAGES = [("quality rules", keep_good_texts), ("near copies", keep_one_of_near_copies), ("decontamination", cut_out_benchmark),
          ("personal data", mask_identifiers), ("token ids", encode)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = written(STAGES[0][1](spark, spark.read.parquet(table_path(tables, "documents")), tables), "documents")
    for name, stage in STAGES[1:]:
        done, docs = docs, written(stage(spark, docs, tables), name.replace(" ", "-"))
        discard(done)
    return docs
