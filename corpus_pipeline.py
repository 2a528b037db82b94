"""Build a token store from raw documents: clean, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input data directory. All stages except the last
preserve the input schema. See ``millweir.llm`` for edge cases. In short: the first stage drops null and empty texts,
the second drops rows with a null or duplicate id, and an empty input produces an empty store.

Usage: ``spark-submit corpus_pipeline.py <data directory> <output directory>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from millweir.llm.decontamination import drop_contaminated
from millweir.llm.documents import read_corpus_table, use_small_batches, working_space
from millweir.llm.jaccard import drop_near_duplicates
from millweir.llm.jobs import DEFAULT_SOURCE_WEIGHTS, write_and_read_back
from millweir.llm.mixing import apply_mix, plan_mix
from millweir.llm.quality import filter_by_quality
from millweir.session import build_session
from millweir.sources.files import ManagedFolder
from millweir.sources.scratch import get_shared_folder, write_table


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    use_small_batches(spark)
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its target weight."""
    return apply_mix(docs, plan_mix(docs, DEFAULT_SOURCE_WEIGHTS))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mixed corpus to a token store, then read back and return each row's position and checksum."""
    return write_and_read_back(docs, output)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and write the store to ``output`` (default: a new shared folder).

    Each intermediate result is materialized in the shared folder, so losing an executor recomputes at most part of
    one stage. It is deleted as soon as the next stage completes.
    """
    staging_dir = ManagedFolder(spark, get_shared_folder(spark), "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir)
    previous_stage_name = None
    *intermediate_stages, (_, final_stage) = STAGES
    try:
        for name, stage in intermediate_stages:
            with working_space(spark):
                docs = write_table(
                    stage(spark, docs, sf_dir), f"{staging_dir.path}/{name}"
                )
            if previous_stage_name:
                staging_dir.remove(previous_stage_name)
            previous_stage_name = name
        return final_stage(spark, docs, sf_dir, output)
    finally:
        staging_dir.remove()


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token store")
    options = parser.parse_args()
    stored_df = run(build_session("corpus pipeline"), options.data_dir, options.output)
    print(f"{stored_df.count()} documents are in {options.output}")


if __name__ == "__main__":
    main()
