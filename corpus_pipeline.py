"""Build packed training sequences from raw documents.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

The pipeline removes toxic documents, exact duplicates, near duplicates and benchmark-contaminated
documents, in that order, then packs the rest. Each stage takes a SparkSession, the previous stage's
output, and the directory containing the `documents`, `labels` and `benchmark` tables.

The four filters return a subset of their input rows unchanged, regardless of the names or null
values of other columns. Long texts are not truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from depositcast.llm import queries
from depositcast.llm.decontamination import drop_contaminated
from depositcast.llm.exact_dedup import drop_exact_duplicates
from depositcast.llm.near_dedup import drop_near_duplicates
from depositcast.llm.toxicity import drop_toxic
from depositcast.runtime import new_scratch_path, create_spark_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.7, using a model trained on `labels`.

    Null and empty texts have no sentences to score and are kept. Duplicate rows are kept or dropped
    together, and rows with a null or duplicate ID are scored independently on their own text.
    """
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest ID.

    Null, empty and blank texts form one group. Null IDs sort last, and duplicate rows are kept once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by 5-word shingle similarity >= 0.8 and keep the smallest ID per cluster.

    Texts without words never match and are kept. A null ID is kept only if its cluster has no other
    ID, and duplicate rows that contain words are kept at most once.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text is covered by benchmark word 13-grams.

    Texts without words are kept. Duplicate rows are kept or dropped together, and rows with a null
    or duplicate ID are checked independently on their own text.
    """
    return drop_contaminated(docs, queries.read_input_table(spark, sf_dir, "benchmark"))


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write packed sequences to `path` (default: a scratch directory) and return their segments.

    A null or empty text becomes a single EOS token. Null IDs and duplicate rows are packed as usual.
    """
    return queries.pack_and_list_pieces(docs, path or new_scratch_path(spark, "packed"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the segments of the packed sequences.

    Each stage's result is written to `<output_dir>/<stage>` and read back by the next stage. The
    sequences are written to `<output_dir>/packed`. `output_dir` defaults to a new directory under
    the shared checkpoint directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_input_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"path": f"{output_dir}/packed"} if stage is pack else {}
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder that all executors reach")
    args = parser.parse_args()
    run(create_spark_session("corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
