"""Provisional labels for products that the language model has not classified yet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gondola.learning.brands import BrandTagger, brand_examples
from gondola.learning.examples import valid_label_or_null, select_unanimous_labels
from gondola.learning.naive_bayes import CategoryModel, EdibilityModel
from gondola.learning.term_votes import TermVotes
from gondola.sources.schemas import CATEGORIES, EDIBILITY


def predicted_labels(
    pending: DataFrame, classified: DataFrame, model_dir: str
) -> DataFrame:
    """Train the four models on all classified items, save them under a new directory, and label pending products."""
    models = {
        "marca": BrandTagger.train(brand_examples(classified), f"{model_dir}/brand"),
        "produto_base": TermVotes.train(
            select_unanimous_labels(classified, col("produto_base")),
            f"{model_dir}/base_product",
        ),
        "categoria": CategoryModel.train(
            select_unanimous_labels(
                classified, valid_label_or_null("categoria", CATEGORIES)
            ),
            f"{model_dir}/category",
        ),
    }
    predictions = pending.select(col("product").alias("item"))
    for label_col, model in models.items():
        predictions = model.predict(predictions).withColumnRenamed(
            "predicted", label_col
        )
    edibility_examples = select_unanimous_labels(
        classified, valid_label_or_null("comestivel", EDIBILITY)
    )
    return EdibilityModel.train(edibility_examples, f"{model_dir}/edibility").predict(
        predictions
    )
