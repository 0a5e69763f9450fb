"""Logistic regression classifier shared by the prediction models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
)

from vouchermart.functions.numbers import total
from vouchermart.storage import materialize

# L2 penalty expressed as a number of examples: it stabilizes small datasets and fades on large ones.
PRIOR_EXAMPLES = 2.0


def log_amount(minor_units: Column | str) -> Column:
    """Log-scale a monetary amount so that 1,000 major units maps to roughly 0."""
    return log((F.abs(minor_units) + 10_000) / 100_000)


def fit_predict_probability(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    features: dict[str, Column],
    output_col: str,
) -> DataFrame:
    """Fit on ``train_df`` and add the predicted probability to ``test_df`` as ``output_col``.

    ``label_col`` must be 0 or 1. Double features are numeric and should be roughly unit scale.
    String and boolean features are one-hot encoded, so only the distinct categories in ``train_df``
    are collected. Null features and unseen categories contribute nothing. Unless both classes are
    present in the training data, every row gets the Laplace-smoothed positive rate.

    ``train_df`` is read once, and identical examples are collapsed into one weighted row for the
    solver's iterations.
    """
    dtypes = train_df.select(
        [expr.alias(name) for name, expr in features.items()]
    ).dtypes
    numeric_cols = {
        f"_{name}": coalesce(features[name], lit(0.0))
        for name, dtype in dtypes
        if dtype == "double"
    }
    categorical_cols = [
        concat(lit(f"{name}="), features[name].cast("string"))
        for name, dtype in dtypes
        if dtype != "double"
    ]
    input_cols = numeric_cols | {
        "_values": array_compact(array(*categorical_cols).cast("array<string>"))
    }

    examples = materialize(
        train_df.withColumns(input_cols).groupBy(label_col, *input_cols).count()
    )
    num_examples, num_positives = examples.agg(
        total("count"), total(col("count") * col(label_col))
    ).first()
    if num_positives in (0, num_examples):
        return test_df.withColumn(
            output_col, lit((num_positives + 1) / (num_examples + 2))
        )

    vocabulary = sorted(
        value for (value,) in examples.select(explode("_values")).distinct().collect()
    )
    encoder = PipelineModel(
        [
            CountVectorizerModel.from_vocabulary(
                vocabulary or [""], "_values", "_indicators"
            ),
            VectorAssembler(
                inputCols=[*numeric_cols, "_indicators"], outputCol="features"
            ),
        ]
    )
    estimator = LogisticRegression(
        labelCol=label_col,
        weightCol="count",
        regParam=PRIOR_EXAMPLES / num_examples,
        standardization=False,
        tol=1e-5,
    )
    model = estimator.fit(encoder.transform(examples))
    predictions = model.transform(encoder.transform(test_df.withColumns(input_cols)))
    return predictions.select(
        *test_df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
