"""A training corpus from raw documents, in five stages.

Each stage is a function of the session, the documents that the stage before it kept, and
the folder of the input tables. ``run`` writes every result to the shared checkpoint folder
and reads it back for the next stage, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import language, mixing, packing, personal_data
from platewise.llm.queries import source_mixture
from platewise.llm.simhash import near_duplicates
from platewise.llm.support import unused_name, workers_import_package
from platewise.llm.tokens import default_tokenizer
from platewise.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language cannot be told or is none of the labelled ones.

    If no document has a label, no language can be told from another and all documents stay.
    """
    workers_import_package(spark)
    found = unused_name(docs, "_found")
    dictionaries, least_lead = language.learn(docs)
    if not dictionaries:
        return docs
    judged = docs.withColumn(found, language.identify(F.col("text"), dictionaries, least_lead))
    return judged.where(~F.col(f"{found}.rejected")).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicate texts: one with the smallest id, or without an id if none has one."""
    workers_import_package(spark)
    row = unused_name(docs, "_row")
    held = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates(held, id_col=row, shingle_words=4, max_bits=4).select(F.col("id").alias(row), "component")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = held.select(row, "doc_id").join(groups, row).groupBy("component").agg(F.min_by(row, order).alias(row)).select(row)
    return held.join(kept, row, "left_semi").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count the characters anew."""
    usual, spans = unused_name(docs, "_usual"), unused_name(docs, "_spans")
    redacted = personal_data.find(docs, personal_data.fit_judge(spark), usual=usual, spans=spans, redacted="text")
    changed = F.size(spans) > 0
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return redacted.select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that kinds of source, languages and sources reach their weights, none twice."""
    mixed = mixing.mix(docs, *source_mixture(docs), mixing.word_count(F.col("text")), max_epochs=1)
    return mixed.select(*docs.columns)


def pack_to_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed into training sequences."""
    workers_import_package(spark)
    return packing.pack(packing.token_pieces(docs.select("doc_id", "text"), default_tokenizer()))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixture", mix_to_weights),
    ("packing", pack_to_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
