"""Predefined reports that run each corpus operator on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from barweave.llm.embedding_dedup import cluster_embeddings
from barweave.llm.exact_dedup import find_exact_duplicates
from barweave.llm.language import fit_language_model, identify_languages
from barweave.llm.lexical_search import search_documents
from barweave.llm.neighbours import nearest_neighbours
from barweave.llm.packing import SequenceLimits, pack_documents
from barweave.llm.piece_codec import encode_pieces
from barweave.llm.piece_model import PieceModel
from barweave.llm.pretokens import vocabulary_path
from barweave.llm.repeated_passages import find_repeated_passages
from barweave.llm.secret_scan import DETECTORS, scan_secrets
from barweave.llm.simhash import cluster_by_simhash
from barweave.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
)
from barweave.llm.token_counts import count_tokens
from barweave.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, documents=2048)
SEVERITY_GRADES = 3


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by non-tentative kind, plus the spans and verdicts of all findings."""
    confident_kinds = [
        detector.kind for detector in DETECTORS if not detector.tentative
    ]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in confident_kinds
        ),
        sha2(format_spans(filter_findings("kind", *confident_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *(
            size(filter_findings("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
        array_join("findings.verdict", ",").alias("verdicts"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and flag the one to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash over three-word shingles, linking pairs within a Hamming distance of 2."""
    return cluster_by_simhash(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50 or more bytes of an earlier one, with a hash of the remainder."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeated_passages(
        read_documents(spark, data_dir), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity of at least 0.9, its cluster, and whether it is kept."""
    return cluster_embeddings(read_embeddings(spark, data_dir), threshold=0.9)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_embeddings(spark, data_dir)
    return nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), k=20
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item, as contamination candidates."""
    return search_documents(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir), k=50
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes, words and SentencePiece tokens, using both native and unigram segmentation."""
    model = PieceModel.load(vocabulary_path(PIECE_VOCABULARY))
    return count_tokens(read_documents(spark, data_dir), model, with_unigram=True)


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as native and unigram SentencePiece ids, and report whether the text round-trips."""
    model = PieceModel.load(vocabulary_path(PIECE_VOCABULARY))
    encoded = encode_pieces(
        read_documents(spark, data_dir), model, verify=True, with_unigram=True
    )
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        "unigram_ids",
        "round_trip",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and language spans, holding out a quarter of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(documents.where(~col("held_out")))
    return identify_languages(documents, model, carry=("doc_id", "held_out"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, grading the flagged ones from mild to severe."""
    return fit_toxicity(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir),
        split_top_grade=SEVERITY_GRADES,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity from 0 to 3 and whether it is rejected as toxic."""
    return score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return the placement of each document chunk."""
    return pack_documents(
        read_documents(spark, data_dir),
        vocabulary_path(PACKING_VOCABULARY),
        SEQUENCE_LIMITS,
    )
