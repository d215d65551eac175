"""Queries that run the text operators on the tables in a corpus directory with production settings.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `conversations` (conv_id, turn, role, text). When an operator rewrites text, its
query returns digests of the output so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tablewarden.llm.chat_format import rotate_perspectives
from tablewarden.llm.decision_list import apply_quality_rules, learn_decision_list
from tablewarden.llm.decontamination import find_benchmark_matches
from tablewarden.llm.line_dedup import drop_shared_lines
from tablewarden.llm.near_dedup import group_near_duplicates
from tablewarden.llm.rule_ensemble import fit_rule_ensemble, score_quality
from tablewarden.llm.secret_scan import BASE_KINDS, scan_secrets
from tablewarden.llm.sentence_pieces import encode_pieces, load_piece_model
from tablewarden.llm.shingle_sets import Similarity
from tablewarden.llm.substring_dedup import remove_repeated_passages
from tablewarden.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tablewarden.sources.warehouse import Warehouse

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

# Holdout sets: these documents' labels are excluded from training and reserved for evaluation.
_TOXICITY_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
_QUALITY_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def fit_corpus_toxicity_model(corpus: Warehouse) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels, excluding the holdout set."""
    training_labels = corpus["labels"].where(f"NOT {_TOXICITY_HELD_OUT}")
    return fit_toxicity_model(corpus["documents"], training_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the spans of its toxic words."""
    corpus = Warehouse(spark, data_dir)
    return score_toxicity(
        _select_texts(corpus), fit_corpus_toxicity_model(corpus)
    ).select(
        *_prediction_columns(_TOXICITY_HELD_OUT, TOXICITY_THRESHOLD),
        _format_spans("toxic_spans", "start", "end"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and return word counts and a text digest per document."""
    deduped_df = remove_repeated_passages(
        _select_texts(Warehouse(spark, data_dir)), window=35
    )
    normalized_text = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _digest(normalized_text, "kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match the benchmark and summarize the matched items."""
    corpus = Warehouse(spark, data_dir)
    matches_df = find_benchmark_matches(
        _select_texts(corpus), corpus["benchmark"], window=10
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return matches_df.withColumn("items", item_ids).select(
        *("doc_id", "n_words", "n_hit"),
        size("items").cast("long").alias("n_items"),
        _digest(array_join("items", ","), "items_sha256"),
        "contaminated",
        coalesce(array_max("matches.n_words"), lit(0)).alias("longest_match"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts by kind and verdict (live or example)."""
    documents = Warehouse(spark, data_dir)["documents"]
    scanned_df = scan_secrets(documents, owner="source", repository="doc_id")

    def count_secrets(field: str, value: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret[field] == value)
        return size(matches).cast("long").alias(f"n_{value}")

    base_secrets = F.filter("secrets", lambda secret: secret["kind"].isin(*BASE_KINDS))
    return scanned_df.withColumn("base", base_secrets).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in BASE_KINDS),
        _digest(_format_spans("base", "kind", "start", "end"), "base_sha256"),
        _format_spans("secrets", "kind", "start", "end").alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in ("live", "example")),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sparse rule ensemble and return the probability that each document is good quality."""
    corpus = Warehouse(spark, data_dir)
    ensemble = fit_rule_ensemble(
        _select_texts(corpus), _quality_training_labels(corpus)
    )
    return score_quality(_select_texts(corpus), ensemble).select(
        *_prediction_columns(_QUALITY_HELD_OUT, QUALITY_THRESHOLD)
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when a line that three documents share stays in only one."""
    texts = _select_texts(Warehouse(spark, data_dir))
    return drop_shared_lines(texts, min_documents=3, min_length=20).select(
        "doc_id", "n_lines", "n_dropped", _digest(col("text"), "kept_sha256")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per conversation and speaker, with its target spans."""
    return rotate_perspectives(Warehouse(spark, data_dir)["conversations"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a word-bigram Jaccard similarity of at least 0.8."""
    similarity = Similarity(shingle_words=2, threshold=0.8)
    return group_near_duplicates(
        _select_texts(Warehouse(spark, data_dir)), similarity
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base quality check and a learned decision list."""
    corpus = Warehouse(spark, data_dir)
    rules = learn_decision_list(_select_texts(corpus), _quality_training_labels(corpus))
    return apply_quality_rules(
        _select_texts(corpus), rules, min_words=20, max_repeat_percent=30
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_by"),
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether they decode back to its text."""
    return encode_documents(Warehouse(spark, data_dir)["documents"])


def encode_documents(documents: DataFrame) -> DataFrame:
    """Encode with the default model; return `doc_id`, `n_pieces`, `piece_ids` and `round_trips`."""
    encoded_df = encode_pieces(
        documents.select("doc_id", "text"), load_piece_model(), verify=True
    )
    n_pieces = coalesce(array_size("piece_ids"), lit(0)).cast("long")
    return encoded_df.select(
        "doc_id", n_pieces.alias("n_pieces"), "piece_ids", "round_trips"
    )


def _select_texts(corpus: Warehouse) -> DataFrame:
    return corpus["documents"].select("doc_id", "text")


def _quality_training_labels(corpus: Warehouse) -> DataFrame:
    return corpus["labels"].where(f"NOT {_QUALITY_HELD_OUT}")


def _prediction_columns(holdout_predicate: str, threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [
        col("doc_id"),
        expr(holdout_predicate).alias("held_out"),
        col("score"),
        predicted,
    ]


def _format_spans(spans_col: str, *fields: str) -> Column:
    formatted = transform(
        spans_col, lambda span: concat_ws(":", *(span[field] for field in fields))
    )
    return array_join(formatted, ",").alias(spans_col)


def _digest(text: Column, alias: str) -> Column:
    return sha2(coalesce(text, lit("")), 256).alias(alias)
