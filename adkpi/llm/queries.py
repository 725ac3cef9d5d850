"""The operators applied to the tables of a data folder, each as a job of (spark, data_dir).

Jobs return short digests of the operators' results: counts, labels, scores
and hashes by document, which are easy to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adkpi.llm import (
    decontamination, katz, languages, licenses, minhash, personal_data, phrases, sentencepieces, set_join, toxicity, vector_search,
)
from adkpi.sources.tables import read_table


def fold(folds: int, key: str = "doc_id") -> Column:
    """A row's fold, from the CRC-32 of its key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document carries license phrases and notices."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and which items."""
    found = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.array_max("hit_shares").alias("containment"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.search_top_k(vectors.where("vec_id % 50 = 0"), vectors)


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    found = sentencepieces.encode_texts(read_table(spark, data_dir, "documents"), sentencepieces.read_model(), keep=["doc_id"])
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "round_trip")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of clear cases, and all places."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_spans(), keep=["doc_id"])
    ruled = F.filter("personal_data", lambda s: s["by_rule"])

    def count(kind: str) -> Column:
        return F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind) for kind in personal_data.RULES),
        F.sha2(places(ruled), 256).alias("base_sha256"),
        places(F.col("personal_data")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds of them outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(3) == 1
    model = languages.train_languages(docs.where(~held_out), "doc_id")
    found = languages.identify_languages(docs, model, keep=["doc_id"])
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        "language_spans",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels outside the held-out fold."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = fold(5) == 0
    model = toxicity.train_toxicity(docs, labels.where(~held_out), "doc_id")
    found = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    score = F.col("toxicity")
    return found.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), F.when(score >= 0.5, 1).otherwise(0).alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and with how many others it is linked."""
    found = set_join.near_duplicates(read_table(spark, data_dir, "documents"), "doc_id")
    return found.select("doc_id", F.col("class").alias("class_id"), F.col("links").alias("n_links"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model finds every document, learned from those outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold(5) != 1).alias("training"))
    found = katz.score_texts(docs, "training", "doc_id")
    return found.select("doc_id", (fold(5) == 1).alias("held_out"), *found.columns[1:])


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near duplicates of every document; the first of each is marked to be kept."""
    found = minhash.duplicate_components(read_table(spark, data_dir, "documents"), "doc_id")
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("component") == F.col("doc_id")).alias("kept"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return phrases.mine_collocations(read_table(spark, data_dir, "documents"))
