"""The text jobs, each over the whole of its tables.

Every function takes ``(spark, tables_dir)``. Where a job returns checksums in
place of long results (token ids, spans), they are derived here from what the
operator returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.llm import (
    bpe, decontamination, language_model, languages, near_duplicates, quality, secrets, sharding, similar_vectors,
    tokens, urls, whitening,
)

#: Rules on hosts and the start of paths; the longest that fits a url decides.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log probability by word counts and by a recurrent
    network, both learned from four of five folds."""
    docs = _table(spark, tables_dir, "documents")
    return language_model.score_documents(docs, held_out=_fold(F.col("doc_id"), 5) == 1)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of secrets by shape, all spans, and a checksum of the fixed shapes' spans."""
    found = _table(spark, tables_dir, "documents").select("doc_id", secrets.secrets("text").alias("spans"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    shapes = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(shapes), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), count("literal"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: word and line counts, share of content, and whether it is kept."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit_line_model(docs, _table(spark, tables_dir, "labels"))
    q = F.col("q")
    return docs.select("doc_id", quality.quality("text", model).alias("q")).select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words",
        quality.fails_rules(q).alias("base_failed"), quality.is_kept(q).alias("kept"), "q.content_share",
    )


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its language, by profiles learned from three of four folds."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(F.col("doc_id"), 4) == 2
    profiles = languages.language_profiles(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), languages.predict_language("text", profiles).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def balance_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes, equal texts together."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents"), shards=24)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a window of 1,024 tokens."""
    return tokens.count_tokens(_table(spark, tables_dir, "documents"), tokens.vocabulary_text(), limit=1024)


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: the rule that decides its url, or the verdict of its host's reputation.

    A page's outcome is the label of the document it shows, whose number
    stands in the url's path: good is labelled good and not toxic."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(urls.url_path(F.col("url")), r"^/[^/]*/([0-9]{1,18})", 1)
    shown = pages.select("page_id", F.when(number != "", number).cast("long").alias("doc_id"))
    labels = _table(spark, tables_dir, "labels")
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    outcomes = shown.join(labels.select("doc_id", good.alias("good")), "doc_id").select("page_id", "good")
    return urls.judge_urls(pages, outcomes, _table(spark, tables_dir, "suffix_rules"), URL_RULES)


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its group of near-duplicates and whether it is the one kept."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), percent=85)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number and checksum of its token ids, and a checksum of the text they decode to."""
    vocabulary = tokens.vocabulary_text()
    encoded = bpe.encode(_table(spark, tables_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    return decontamination.find_items(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding and leading component: its whitened value and how much the component explains.

    Entries are put on a grid of 1/1024 first, so that counts and sums are exact."""
    finite = lambda c: F.abs(c) < F.lit(float("inf"))
    grid = F.transform("embedding", lambda c: F.when(finite(c), F.floor(c.cast("double") * 1024).cast("double") + 100_000))
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", grid.alias("embedding"))
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], columns)
    rows = whitening.whiten(vectors, model)
    error = whitening.identity_error(rows, len(model.variances))
    explained = F.element_at(F.array(*map(F.lit, model.explained)), F.col("component"))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).withColumn(
        "component", F.col("place") + 1
    ).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).alias("identity_error"),
    )


def link_similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding: how many others it links with, its group, and whether it is the one kept."""
    return similar_vectors.link_similar(_table(spark, tables_dir, "embeddings"), similarity=0.9)
