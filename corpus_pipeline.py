"""Five-stage pipeline that turns raw documents into packed training sequences.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. Each stage is a function that takes
the Spark session, the output of the previous stage, and the input data directory.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.errors import SettingsError
from millrace.files import Folder
from millrace.llm import plans
from millrace.llm.columns import unnest_row, nest_row
from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.quality import score_quality
from millrace.llm.simhash import drop_near_duplicates
from millrace.session import build_session
from millrace.workspace import new_workspace, temporary_tables

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty ones."""
    scored_df = score_quality(nest_row(docs, text=col("text")), keep=["row"])
    return unnest_row(scored_df.filter("kept"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def keep_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions. Null is its own category."""
    input_cols = {"doc_id", "text", *plans.MIXTURE}
    nested_df = nest_row(
        docs, **{name: col(name) for name in docs.columns if name in input_cols}
    )
    return unnest_row(
        plans.apply_default_mixture(nested_df, keep=["row"]).filter("sampled")
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position. Empty text is one token."""
    return plans.sequence_layout(docs)


PIPELINE_STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", keep_distinct),
    ("simhash_near_dedup", keep_dissimilar),
    ("source_mixing", keep_mixture),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each output to the shared directory.

    Every stage but the last preserves all input columns, including extra ones. Text is never
    truncated, and every stage accepts an empty table.
    """
    return run_stages(spark, data_dir, PIPELINE_STAGES)


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[Stage],
    work_dir: str | None = None,
) -> DataFrame:
    """Run the stages in order. Each output is written, marked complete, and read back.

    Args:
        work_dir: Directory for stage outputs. Defaults to a new one under the shared directory.
            Pass the directory of an interrupted run to resume after its last completed stage.
            Resuming fails if a stage read a different table; changes within a table go undetected.
    """
    folder = Folder(spark, work_dir or new_workspace(spark, "corpus"))
    docs = plans.documents(spark, data_dir)
    source = str(data_dir).rstrip("/")
    for name, stage in stages:
        marker_file = f"{name}.json"
        if not folder.exists(marker_file):
            table = folder.reserve(f"{name}-")
            with temporary_tables():
                stage(spark, docs, data_dir).write.parquet(folder / table)
            folder.write_json(marker_file, {"source": source, "table": table})
        marker = folder.read_json(marker_file)
        if marker["source"] != source:
            raise SettingsError(
                f"{folder / marker_file} is about {marker['source']}, not {source}"
            )
        docs = spark.read.parquet(folder / marker["table"])
        source = marker["table"]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the layout of the sequences")
    parser.add_argument(
        "--token-ids", action="store_true", help="write the sequences themselves"
    )
    parser.add_argument(
        "--work-dir", help="keep the stages' results here, and resume from them"
    )
    options = parser.parse_args()
    spark = build_session("corpus-pipeline")
    filtered_df = run_stages(
        spark, options.data_dir, PIPELINE_STAGES[:-1], options.work_dir
    )
    pack_fn = plans.training_sequences if options.token_ids else plans.sequence_layout
    with temporary_tables():
        pack_fn(filtered_df).write.parquet(options.output)


if __name__ == "__main__":
    main()
