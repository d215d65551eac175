"""Sensitive column classifier, trained on the existing masking rules.

The model is naive Bayes over column name tokens and the column type. Training is a single count
aggregation, so it takes one pass over the data and does not depend on partitioning.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from tablewarden.functions.mask_types import base_type, mask_type_of
from tablewarden.keys import CATALOG_COLUMN_KEY, COLUMN_KEY, TABLE_KEY
from tablewarden.operators.catalog import rename_table_to_model, rename_model_to_table
from tablewarden.operators.masking_rules import explode_masked_columns
from tablewarden.operators.skew import Lookup, skew_join
from tablewarden.session import run_concurrently
from tablewarden.sources.schemas import create_literal_df
from tablewarden.storage.scratch import checkpoint
from tablewarden.storage.versioned import VersionedTable

NUM_FEATURES = 2**16
_QUALITY_SCHEMA = "held_out_rows bigint, sensitive_rows bigint, precision double, recall double, auc double"


def label_columns(masked_nodes: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Return every catalog column with its `label` and a table-level `held_out` flag.

    Only tables with at least one masked column are labelled, as the rest may be unreviewed.
    A quarter of the table names are held out, selected by hash to keep the split deterministic.
    """
    masked_columns = explode_masked_columns(masked_nodes, TABLE_KEY).distinct()
    reviewed_tables = (
        masked_columns.select(*TABLE_KEY).distinct().withColumn("unlisted", lit(False))
    )
    columns = skew_join(
        rename_table_to_model(catalog_columns), reviewed_tables, TABLE_KEY, "left"
    ).join(masked_columns.withColumn("listed", lit(True)), list(COLUMN_KEY), "left")
    return rename_model_to_table(columns).selectExpr(
        *CATALOG_COLUMN_KEY,
        "data_type",
        "coalesce(listed, unlisted) AS label",
        "left(md5(table_name), 1) < '4' AS held_out",
    )


def _with_feature_tokens(columns: DataFrame) -> DataFrame:
    """Add `evidence` tokens: the name's unigrams, bigrams and last word, plus the column type."""
    spaced_name = regexp_replace("column_name", r"(?<=\p{Ll})(?=\p{Lu})", " ")
    tokens = regexp_extract_all(lower(spaced_name), lit(r"\p{L}+"), 0)
    return (
        columns.withColumns({"_words": tokens, "_base_type": base_type()})
        .withColumn("_type", coalesce(mask_type_of("_base_type"), "_base_type"))
        .selectExpr(
            *columns.columns,
            """concat(
                _words,
                transform(_words, (word, at) -> word || ' ' || coalesce(get(_words, at + 1), '$')),
                array('type:' || _type)
            ) AS evidence""",
        )
    )


def train_model(labelled: DataFrame) -> PipelineModel:
    """Fit the model on the labelled columns, excluding the holdout set."""
    examples = _with_feature_tokens(
        labelled.where("label IS NOT NULL AND NOT held_out")
    )
    # Add one empty example per class so the model is defined even if the rules provide none.
    placeholders = create_literal_df(
        labelled.sparkSession,
        [([], False), ([], True)],
        "evidence array<string>, label boolean",
    )
    training = placeholders.unionByName(examples.select(*placeholders.columns))
    stages = [
        HashingTF(
            inputCol="evidence",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.3),
    ]
    return Pipeline(stages=stages).fit(
        training.selectExpr("evidence", "double(label) AS label")
    )


def score_columns(model: PipelineModel, columns: DataFrame) -> DataFrame:
    """Add a `score` from 0 to 1 to rows with a `column_name` and a `data_type`."""
    # Names and types repeat across tables, so each combination is scored once.
    distinct_columns = columns.select("column_name", "data_type").distinct()
    predictions = model.transform(_with_feature_tokens(distinct_columns))
    scores = predictions.select(
        *distinct_columns.columns, vector_to_array("probability")[1].alias("score")
    )
    joined = Lookup.of(scores, distinct_columns.columns).join(
        columns, spread_by=columns.columns
    )
    return joined.select(*columns.columns, "score")


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: precision and recall at a 0.5 threshold, and ROC AUC."""
    holdout = scored.where("held_out AND label IS NOT NULL")
    metrics = holdout.selectExpr(
        "count(*) AS total",
        "count_if(label) AS sensitive",
        "try_divide(count_if(label AND score >= 0.5), count_if(score >= 0.5))",
        "try_divide(count_if(label AND score >= 0.5), count_if(label))",
    ).first()
    auc = None
    if 0 < metrics.sensitive < metrics.total:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        auc = evaluator.evaluate(holdout.selectExpr("score", "double(label) AS label"))
    return create_literal_df(scored.sparkSession, [(*metrics, auc)], _QUALITY_SCHEMA)


def suggest_masked_columns(
    masked_nodes: DataFrame, catalog_columns: DataFrame, output_dir: str
) -> DataFrame:
    """Train a model and use it to score every column in the warehouse.

    Writes `scores`, `quality` metrics and the fitted `model` to `output_dir`, which must be new.
    Load the model with `PipelineModel.load` to reuse it in `score_columns`.
    """
    spark = catalog_columns.sparkSession
    labelled = checkpoint(label_columns(masked_nodes, catalog_columns))
    model = train_model(labelled)

    def score_and_evaluate() -> DataFrame:
        scored = score_columns(model, labelled).drop("data_type")
        saved_scores = VersionedTable(spark, f"{output_dir}/scores").replace(scored)
        VersionedTable(spark, f"{output_dir}/quality").replace(
            evaluate_holdout(saved_scores)
        )
        return saved_scores

    scores, _ = run_concurrently(
        spark, score_and_evaluate, lambda: model.save(f"{output_dir}/model")
    )
    return scores
