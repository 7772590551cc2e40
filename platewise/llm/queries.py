"""The operators of this package applied to whole tables.

Each function takes the session and the folder that holds the tables, one Parquet table
each: ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.frames import literal_rows
from platewise.llm import fingerprints, language, language_model, mixing, packing, personal_data, token_files, warc
from platewise.llm.lexical_search import best_documents
from platewise.llm.near_vectors import near_vectors
from platewise.llm.simhash import near_duplicates
from platewise.llm.support import workers_import_package
from platewise.llm.token_alignment import align_tokenizers, default_vocabularies
from platewise.llm.tokens import default_tokenizer
from platewise.llm.url_rules import judge_urls
from platewise.session import materialize, work_folder

#: Kinds of source, then languages. Crawls get a third of the tokens, the other sources share the rest.
MIX_WEIGHTS = {
    "crawl": (1.0, {"en": 5.0, mixing.OTHERS: 5.0}),
    "curated": (2.0, {"en": 6.0, "de": 1.5, mixing.OTHERS: 2.5}),
}
#: The sources that are crawls; all others are curated.
CRAWLS = ("src0",)

#: (host, path, verdict)
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    workers_import_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the usual patterns, their digest, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.fit_judge(spark))
    counts = [F.size(personal_data.of_kind(F.col("usual"), k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("usual")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training sequences of 4096 tokens, as few as possible."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, default_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def source_mixture(docs: DataFrame) -> tuple[dict, list[Column]]:
    """Weights and levels for ``mixing.mix``: ``MIX_WEIGHTS``, and below each language equal weights for all sources."""
    source = F.coalesce("source", F.lit(""))
    sources = [r[0] for r in docs.select(source).distinct().collect()]
    crawls = [s for s in sources if s in CRAWLS]
    members = {"crawl": dict.fromkeys(crawls, 1.0), "curated": {s: 1.0 for s in sources if s not in crawls}}
    weights = {
        kind: (weight, {lang: (share, members[kind]) for lang, share in languages.items()}) for kind, (weight, languages) in MIX_WEIGHTS.items()
    }
    return weights, [F.when(source.isin(crawls), "crawl").otherwise("curated"), F.col("lang"), source]


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a mixture with set weights for kinds of source, languages and sources, short ones repeated once."""
    docs = table(spark, folder, "documents")
    mixed = mixing.mix(docs, *source_mixture(docs), mixing.word_count(F.col("text")), max_epochs=2)
    return mixed.select("doc_id", "lang", "source", mixing.word_count(F.col("text")).alias("n_words"), "epoch")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    pages = table(spark, folder, "pages")
    archives = warc.write_archives(pages, work_folder(spark, "archives"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of the document with its second half replaced, and how alike they are."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held = fingerprints.lexicon(docs)
    rows = materialize(
        fingerprints.edited_halves(docs).select(
            "id",
            "tie",
            "next_id",
            "next_tie",
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprints.fingerprint(F.col("text"), held).alias("own"),
            fingerprints.fingerprint(F.col("edited"), held).alias("other"),
        )
    )
    after = materialize(rows.groupBy(F.col("id").alias("next_id"), F.col("tie").alias("next_tie")).agg(F.first("own").alias("after")))
    return rows.join(after, ["next_id", "next_tie"]).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("other")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("other")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("after")).alias("near_next"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    learnt = language.learn(docs.where(~held_out))
    judged = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), *learnt).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def tokenize_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    parts = token_files.write_token_files(docs, work_folder(spark, "tokens"), default_tokenizer())
    return token_files.read_token_files(parts).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.93."""
    return near_vectors(table(spark, folder, "embeddings"), min_cosine=0.93)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    return judge_urls(table(spark, folder, "pages"), literal_rows(spark, URL_RULES, "host string, path string, verdict string"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits."""
    found = near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return best_documents(table(spark, folder, "benchmark"), table(spark, folder, "documents"), k=10)


def align_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and which of their ids stand for each other."""
    return align_tokenizers(table(spark, folder, "documents"), *default_vocabularies())


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of three-word sequences learnt from four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = language_model.learn(docs.where(~held_out), order=3)
    scored = language_model.score(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
