"""A classifier that separates stock-room notes from product descriptions, trained on manual labels.

It uses naive Bayes over unigrams, bigrams, case and length. The model is just a table of counts,
so a labelled description can be held out by subtracting its own contribution from the counts. That
gives exact leave-one-out scores in a single pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_upper_case
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialise

# Additive smoothing: the pseudocount per feature, split between the classes by class size.
_SMOOTHING = 2.0


def label_descriptions(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Label each trimmed description by majority vote, or with null if tied or unreviewed."""
    note_votes = F.count_if("is_operational")
    product_votes = F.count_if(~F.col("is_operational"))
    return (
        union_by_name(
            [
                reviews.select("description", "is_operational"),
                products.select("description"),
            ]
        )
        .groupBy(F.trim("description").alias("description"))
        .agg(
            F.when(note_votes != product_votes, note_votes > product_votes).alias(
                "reviewed_label"
            )
        )
        .where(F.col("description") != "")
    )


def _extract_features(text: Column) -> Column:
    """Return the distinct hashed features of the full text. All numbers map to the same token."""
    tokens = F.regexp_extract_all(
        F.regexp_replace(F.lower(text), r"\d+", "0"), F.lit(r"[\p{L}\p{M}]+|\S"), 0
    )
    pad = F.array(F.lit(""))
    bigrams = F.zip_with(
        F.concat(pad, tokens), F.concat(tokens, pad), lambda a, b: F.xxhash64(a, b)
    )
    shape = F.array(
        F.xxhash64(F.lit("case"), is_upper_case(text), text == F.lower(text)),
        F.xxhash64(F.lit("length"), F.floor(2 * F.log2(F.length(text)))),
    )
    return F.array_distinct(
        F.concat(F.transform(tokens, lambda a: F.xxhash64(a)), bigrams, shape)
    )


def classify(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Score every description from 0 (product) to 1 (note), leaving out its own label."""
    label = F.col("reviewed_label")
    descriptions = materialise(label_descriptions(reviews, products))
    class_sizes = descriptions.agg(F.count_if(label), F.count_if(~label)).first()
    # Key by digest to avoid copying the text once per exploded feature.
    hashed = descriptions.withColumn("digest", F.unhex(F.sha2("description", 256)))
    features = hashed.select(
        "digest",
        label,
        F.explode(_extract_features(F.col("description"))).alias("feature"),
    )
    feature_counts = (
        features.where(label.isNotNull())
        .groupBy("feature")
        .agg(
            F.count_if(label).alias("in_notes"), F.count_if(~label).alias("in_products")
        )
    )

    is_note, is_product = (
        label.eqNullSafe(value).cast("long") for value in (True, False)
    )
    # Class pseudocounts bias a text with no evidence towards the product class.
    num_notes = class_sizes[0] + 1 - is_note
    num_products = class_sizes[1] + 2 - is_product
    prior = _SMOOTHING / (num_notes + num_products)
    note_rate = (F.zeroifnull("in_notes") - is_note) / num_notes + prior
    product_rate = (F.zeroifnull("in_products") - is_product) / num_products + prior
    # Sum as decimals so that the result doesn't depend on row order.
    log_likelihood_ratio = F.sum(
        F.log(note_rate / product_rate).cast("decimal(8, 6)")
    ).cast("double")
    # Features are correlated, so the unscaled sum would be overconfident.
    log_odds = (log_likelihood_ratio + F.log(num_notes / num_products)) / F.sqrt(
        F.count("*")
    )
    scores = (
        skew_join(features, feature_counts, ["feature"], "left")
        .groupBy("digest", label)
        .agg((1 / (1 + F.exp(-log_odds))).alias("score"))
    )
    return hashed.join(scores.drop("reviewed_label"), "digest").select(
        "description",
        label,
        "score",
        (F.col("score") >= 0.5).alias("predicted_operational"),
    )
