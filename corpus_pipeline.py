"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, whose
``labels`` table is used to train the two classifiers. All stages but the last return documents and
pass extra columns through unchanged, regardless of their names. Every stage processes texts of any
length without truncation and returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR NEW_FOLDER
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.llm import queries, toxicity
from ticketmill.llm.packing import pack
from ticketmill.llm.quality import drop_low_quality
from ticketmill.llm.repeated_passages import remove_repeats
from ticketmill.llm.simhash import drop_near_duplicates
from ticketmill.scratch import chain_steps
from ticketmill.session import build_session
from ticketmill.sources.datasets import read_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents.

    Null and empty texts are scored as having no words. A score of exactly 0.5 counts as toxic. Rows
    that share an id are all dropped if any of them is toxic. Rows with a null id are kept.
    """
    labels = read_table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(
        docs, toxicity.train(queries.read_documents(spark, sf_dir), labels)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is far above the typical value for their language.

    Repetitive texts and texts with no words, including null and empty ones, are also dropped. A
    perplexity equal to the threshold passes, and null is treated as a separate language. Rows that
    share an id are kept or dropped together. Rows with a null id are kept.
    """
    return drop_low_quality(docs, queries.read_trusted_documents(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates.

    The row with the lowest id is kept, with ties broken by ascending text. Texts with no words,
    including null and empty ones, are duplicates of each other. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in a document with a lower id, and recompute ``n_chars``.

    Rows that share an id are not deduplicated against each other, and rows with a null id are not
    edited. A document is dropped if all its words are removed, but kept if it had none to begin
    with. ``n_chars`` is null for a null text.
    """
    deduplicated_df = remove_repeats(docs, queries.REPEAT_WORDS)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with its token ids, sequence and offset.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are all
    packed. Equal-length pieces are ordered deterministically by content. Extra columns are dropped.
    """
    return pack(queries.tokenize_for_training(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", filter_toxicity),
    ("quality", filter_quality),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet to the shared directory."""
    steps = [partial(_apply_stage, stage, sf_dir) for _, stage in STAGES]
    return chain_steps(queries.read_documents(spark, sf_dir), steps)


def _apply_stage(stage: Callable, sf_dir: str, docs: DataFrame) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and write the packed pieces as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the documents and their labels"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
