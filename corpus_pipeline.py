"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve their input columns. Null and empty texts pass every filter; see the
individual operators for how other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tablewarden.llm.decontamination import remove_contaminated
from tablewarden.llm.line_dedup import drop_shared_lines
from tablewarden.llm.near_dedup import remove_near_duplicates
from tablewarden.llm.queries import (
    TOXICITY_THRESHOLD,
    fit_corpus_toxicity_model,
    encode_documents,
)
from tablewarden.llm.shingle_sets import Similarity
from tablewarden.llm.toxicity import remove_toxic
from tablewarden.sources.warehouse import Warehouse
from tablewarden.storage.scratch import Staging, new_scratch_path


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return remove_toxic(
        docs, fit_corpus_toxicity_model(Warehouse(spark, sf_dir)), TOXICITY_THRESHOLD
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each line that three documents share in only one, and bring `n_chars` up to date."""
    metadata = struct("*").withField("text", lit("")).alias("row")
    deduplicated = drop_shared_lines(docs.select("doc_id", "text", metadata))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        has_dropped_lines = col("n_dropped") > 0
        row = row.withField(
            "n_chars", when(has_dropped_lines, length).otherwise(col("row.n_chars"))
        )
    return deduplicated.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return remove_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return remove_contaminated(docs, Warehouse(spark, sf_dir)["benchmark"])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and check that they decode to the original text."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the corpus documents, materializing intermediate results as Parquet.

    The result reads from the cleaned documents, which are retained in a new directory under
    `spark.checkpoint.dir`. The output of earlier stages is deleted.
    """
    *initial_stages, (_, final_cleaning_stage), (_, encoding_stage) = STAGES
    docs = Warehouse(spark, sf_dir)["documents"]
    cleaned_path = new_scratch_path(spark, "cleaned-documents")
    with Staging(spark) as staging:
        for _, stage in initial_stages:
            docs = staging.keep(stage(spark, docs, sf_dir))
        final_cleaning_stage(spark, docs, sf_dir).write.parquet(cleaned_path)
    return encoding_stage(
        spark, spark.read.schema(docs.schema).parquet(cleaned_path), sf_dir
    )
