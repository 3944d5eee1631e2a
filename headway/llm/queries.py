"""Reports that run each corpus operator with its standard parameters on a full table from an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lower,
    lpad,
    make_valid_utf8,
    sha2,
    size,
    when,
)

from headway import sizing
from headway.llm.embedding_dedup import cluster_embeddings
from headway.llm.filter_audit import DEFAULT_FILTERS, audit_filters, text_statistics
from headway.llm.html_extraction import extract_main_text
from headway.llm.language_id import LanguageModel, identify_languages
from headway.llm.licenses import scan_licenses
from headway.llm.line_dedup import dedup_lines
from headway.llm.mixing import cyclic_weights, plan_mix
from headway.llm.neighbours import find_nearest_neighbours
from headway.llm.pieces import encode_texts
from headway.llm.simhash import cluster_by_simhash
from headway.llm.substring_dedup import remove_repeated_substrings
from headway.llm.token_alignment import align_tokens, score_links
from headway.llm.toxicity import ToxicityModel, score_toxicity
from headway.operators.joins import lookup_join
from headway.scratch import materialize
from headway.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read `documents`, `pages` or `embeddings`, repartitioning across cores if the file is not splittable."""
    return sizing.spread(spark.read.parquet(table_path(input_dir, name)))


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's licence mention positions, and its labels both without and with template matches."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(
        read_corpus(spark, input_dir, "documents"), wrapped=True
    ).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(col("labels")).alias("labels"),
        "score",
    )


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 of all embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus(spark, input_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, k=20
    )


def source_mix_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words it contributes to the mix."""
    plan = plan_mix(
        read_corpus(spark, input_dir, "documents"),
        cyclic_weights(SOURCE_WEIGHTS),
        keep=["doc_id"],
    )
    return plan.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text without lines within edit distance 1 of an earlier line, and the number removed."""
    cleaned = dedup_lines(
        read_corpus(spark, input_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "row.*", size("removed_lines").cast("long").alias("n_removed")
    )


def repeated_substring_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's byte and span counts for repeats of 400+ bytes, and the remaining `text` with a digest.

    In `text`, partial UTF-8 characters left by a removal are replaced with U+FFFD.
    """
    return remove_repeated_substrings(
        read_corpus(spark, input_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("spans") > 0).alias("has_repeats"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's links at a cosine similarity threshold of 0.9, its cluster, and whether to keep it."""
    return cluster_embeddings(
        read_corpus(spark, input_dir, "embeddings"), threshold=0.9
    )


def token_report(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, and digests of its token ids and decoded text."""
    return encode_texts(
        read_corpus(spark, input_dir, "documents"), model_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% `held_out` split."""
    docs = read_corpus(spark, input_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out()
    )
    predictions = identify_languages(
        docs, LanguageModel.fit(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def simhash_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles, and its cluster at a maximum Hamming distance of 2."""
    clusters = cluster_by_simhash(
        read_corpus(spark, input_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each web page's main text, and the number of blocks removed as repeats or based on their markup."""
    extracted = extract_main_text(read_corpus(spark, input_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "repeated_blocks", "marked_blocks"
    )


def tokenizer_alignment_report(
    spark: SparkSession,
    input_dir: str,
    a_path: str | None = None,
    b_path: str | None = None,
) -> DataFrame:
    """Compare two tokenizers per document: token counts, alignment groups and frequency of pairs with the same end offset."""
    outputs = ("n_a", "n_b", "n_groups", "groups", "id_pairs")
    aligned = align_tokens(
        read_corpus(spark, input_dir, "documents"), a_path, b_path, "same_end", outputs
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def filter_order_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report dropped documents, overall and by label, per source, ordering of the five default filters and step."""
    text_stats = text_statistics(
        read_corpus(spark, input_dir, "documents"), keep=["source"]
    )
    labelled = lookup_join(
        text_stats.select("*", "row.doc_id"), _read_labels(spark, input_dir), ["doc_id"]
    )
    drop_conditions = {
        name: expr(condition) for name, condition in DEFAULT_FILTERS.items()
    }
    loss_conditions = {
        "good_lost": col("quality") == 1,
        "toxic_lost": col("toxic") == 1,
    }
    audit = audit_filters(labelled, drop_conditions, col("row.source"), loss_conditions)
    return audit.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def toxicity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the 20% `held_out` split."""
    docs = read_corpus(spark, input_dir, "documents").select(
        "doc_id", "text", _is_held_out()
    )
    model = ToxicityModel.fit(
        docs.filter("NOT held_out"), _read_labels(spark, input_dir)
    )
    return score_toxicity(docs, model, keep=["doc_id", "held_out"]).drop("features")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def _read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per labelled document. Conflicting labels resolve to 1."""
    labels = spark.read.parquet(table_path(input_dir, "labels")).groupBy("doc_id")
    return materialize(
        labels.agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")),
        "labels",
    )
