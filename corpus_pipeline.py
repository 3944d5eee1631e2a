"""Convert raw documents to token IDs: language identification, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output, and the input directory. All stages except the last
preserve their input columns, including extra ones, and all of them accept an empty DataFrame.
Each stage processes the full text without truncation.
"""

from __future__ import annotations

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from headway.llm.language_id import LanguageModel, filter_by_language_score
from headway.llm.line_dedup import dedup_lines
from headway.llm.mixing import cyclic_weights, mix_sources
from headway.llm.pieces import encode_texts, model_digest
from headway.llm.queries import SOURCE_WEIGHTS, read_corpus
from headway.llm.simhash import drop_near_duplicates
from headway.plans.job import Job
from headway.session import build_session
from headway.sources.tables import table_path

log = logging.getLogger(__name__)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Predict `lang` with a model fitted on the labelled documents, and drop the documents it rejects.

    A text is rejected if it is null, contains no letters, or scores too low for every language. If there is no
    labelled training data, log a warning and return all documents that contain a letter, unchanged.
    """
    model = LanguageModel.fit(docs)
    if model.languages:
        return filter_by_language_score(docs, model)
    log.warning("no document has both a language and a letter, so none is identified")
    return docs.filter(col("text").rlike(r"\p{L}"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and recompute `n_chars`.

    Lines shorter than ten characters are removed only if they are exact duplicates. Documents left blank by
    deduplication are dropped. Documents that were already null or blank are kept unchanged.
    """
    deduped_df = dedup_lines(docs, max_edits=1)
    filtered_df = deduped_df.filter(
        (size("removed_lines") == 0) | col("row.text").rlike(r"\S")
    ).select("row.*")
    return (
        filtered_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else filtered_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights. Copies keep their `doc_id`.

    A null source is treated as its own source. Documents with no words are excluded.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), max_repeats=3)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, SentencePiece `ids` and `n_tokens` per row. Null text yields no tokens."""
    encoded_df = encode_texts(docs, keep=["doc_id", "lang", "source"])
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, checkpointing each result to `<output_dir>/stages` as Parquet.

    A rerun reuses completed stages if the input is unchanged. A vocabulary change reruns only the encoding stage.
    Without an `output_dir`, checkpoints are kept in the shared directory for the lifetime of the application.
    """
    job = Job(spark, output_dir)
    vocab_digest = model_digest()
    docs = read_corpus(spark, sf_dir, "documents")
    job.depend_on(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        job.depend_on_settings(
            stage=name, vocabulary=vocab_digest if stage is encode_pieces else None
        )
        docs = job.stage(name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages; name it again to resume",
    )
    args, spark = parser.parse_args(), build_session()
    run(spark, args.input, args.output)
    stage_store = Job(spark, args.output).stages
    for name, _ in STAGES:
        print(
            name, stage_store.read(name).count(), *stage_store.folders(name), sep="\t"
        )


if __name__ == "__main__":
    main()
