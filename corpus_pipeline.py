"""From raw documents to packed training sequences: filter, deduplicate, redact, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder with the corpus tables, and processes the
full output of the previous stage. All but the last return the columns of ``documents`` and pass through any extra
columns unchanged, regardless of name. Input texts are never truncated, and empty input produces empty output.

    python corpus_pipeline.py --data tables --output out
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from barweave import storage
from barweave.llm.frames import materialize_steps
from barweave.llm.packing import pack_documents
from barweave.llm.pretokens import vocabulary_path
from barweave.llm.queries import PACKING_VOCABULARY, SEQUENCE_LIMITS, toxicity_model
from barweave.llm.repeated_passages import remove_repeated_passages
from barweave.llm.secret_scan import DETECTORS, redact_secrets
from barweave.llm.simhash import drop_near_duplicates
from barweave.llm.tables import read_documents
from barweave.llm.toxicity import drop_toxic
from barweave.plans.staged_run import Stage, run_stages
from barweave.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Each row is scored on its own text, so duplicate rows and null ids get no special handling. Null and empty texts
    are treated as having no toxicity signal, and a document that scores exactly at the threshold is kept.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null, empty and blank texts form one cluster. Identical rows are deduplicated, distinct texts that tie for the
    smallest id are all kept, and a null id is chosen only if its cluster has no other id.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, and drop documents left empty.

    A secret that overlaps a removed passage is removed entirely, since the next stage could not detect the remainder.
    Null and empty texts are left unchanged, as are rows with a null id.
    Rows that share an id, including duplicates, are not deduplicated against each other.
    """
    return _recompute_n_chars(
        remove_repeated_passages(
            docs,
            min_length=50,
            indivisible=[detector.pattern for detector in DETECTORS],
        )
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied example values.

    No rows are dropped; null and empty texts are unchanged. Null sources count as one owner, and duplicate rows count once.
    """
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their ids, into sequences of 2048 tokens.

    All rows are packed, including duplicates and null ids. A null or empty text yields only the end-of-text token.
    Chunks of equal length are packed in id order.
    """
    return pack_documents(
        docs, vocabulary_path(PACKING_VOCABULARY), SEQUENCE_LIMITS, with_ids=True
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", keep_one_per_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each result is written to the shared folder as Parquet, read back, and deleted once the next one is complete.
    """
    return materialize_steps(
        read_documents(spark, sf_dir),
        [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES],
    )


def run_to_folder(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but keep each stage's result under ``output``, in a folder named after the stage.

    Rerunning on the same tables after an interruption resumes from the first incomplete stage. If the documents or
    labels have changed, all stages are rerun.
    """
    documents = read_documents(spark, sf_dir)
    output_paths = [
        storage.output_folder(spark, output, name, sf_dir) for name, _ in STAGES
    ]

    def run_stage(index: int) -> None:
        docs = spark.read.parquet(output_paths[index - 1]) if index else documents
        STAGES[index][1](spark, docs, sf_dir).write.parquet(
            output_paths[index], mode="overwrite"
        )

    input_paths = [
        storage.join(sf_dir, f"{name}.parquet") for name in ("documents", "labels")
    ]
    stages = [
        Stage(
            name,
            output_paths[index],
            partial(run_stage, index),
            inputs=() if index else input_paths,
        )
        for index, (name, _) in enumerate(STAGES)
    ]
    return run_stages(spark, stages)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets one table per stage"
    )
    args = parser.parse_args()
    run_to_folder(build_session(), args.data, args.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, since the text may have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


if __name__ == "__main__":
    main()
