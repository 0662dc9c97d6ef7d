"""Pipeline that converts raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All
stages but the last return the columns of `documents` and drop any others. Null and empty texts pass
every filter, null and duplicate ids are handled as documented by each operator, and an empty input
produces an empty result.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallystar.llm import (
    decontamination,
    jaccard,
    line_dedup,
    packing,
    queries,
    toxicity,
)
from tallystar.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from tallystar.session import build_session
from tallystar.sources.workspace import materialize, scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the documents and labels in `sf_dir`."""
    model = queries.train_toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in a document with a lower id, updating `n_chars` for changed texts."""
    deduped_df = line_dedup.dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark in `sf_dir`."""
    benchmark_df = read_corpus(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), benchmark_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into token id sequences with power-of-two lengths."""
    return queries.pack_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="new folder for the sequences, one subfolder per length"
    )
    args = parser.parse_args()
    packing.write_buckets(
        run(build_session("corpus-pipeline"), args.corpus), args.output
    )


if __name__ == "__main__":
    main()
