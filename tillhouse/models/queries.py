"""Query entry points for the models. ``data_dir`` is a built warehouse or an extract.

Manual labels are read from ``description_reviews.parquet`` in the same folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import defaults
from tillhouse.analytics.queries import customer_value
from tillhouse.models import baskets, catalogue, demand, notes, segments
from tillhouse.plans.dimensions import PRODUCT
from tillhouse.plans.layers import Layers, open_layers
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import ORDERS, PRODUCTS


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared descriptions to find potentially miscoded products.

    Links are transitive. Each group is identified by its smallest code.
    """
    return catalogue.find_alias_groups(open_layers(spark, data_dir).dimension(PRODUCT))


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_invoices: int = defaults.MIN_INVOICES
) -> DataFrame:
    """Find all sets of products that are frequently bought on the same invoice.

    Counts are exact, and there is no limit on basket or itemset size.
    """
    lines = open_layers(spark, data_dir).lines_for_one_pass()
    return baskets.frequent_product_sets(lines, min_invoices)


def classify_operational_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each description is to be a stock-room note, based on the manual labels.

    This catches notes that the fixed keyword list misses. Scores are leave-one-out, so the
    labelled rows can be used to evaluate the classifier.
    """
    return _score_descriptions(open_layers(spark, data_dir), Extract(spark, data_dir))


def resolve_ambiguous_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a description and price for each conflicting product snapshot, with its basis.

    No tables are modified. Proposals whose basis is ``undecided`` most need manual review.
    """
    return _propose_resolutions(open_layers(spark, data_dir), Extract(spark, data_dir))


def recoverable_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the excluded order lines that the proposed conflict resolutions would recover.

    Lines carry the proposed price. Use the result to prioritise proposals for review.
    """
    layers = open_layers(spark, data_dir)
    proposals = _propose_resolutions(layers, Extract(spark, data_dir))
    return catalogue.find_recoverable_lines(
        layers.silver(ORDERS), layers.dimension(PRODUCT), proposals
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand, using prices as of the invoice date.

    The elasticity is the slope of ln(quantity) on ln(price). Products sold at only one price are
    omitted.
    """
    layers = open_layers(spark, data_dir)
    return demand.estimate_price_elasticity(
        layers.silver(ORDERS), layers.dimension(PRODUCT)
    )


def forecast_product_demand(
    spark: SparkSession, data_dir: str, cut_off: date = defaults.FORECAST_CUT_OFF
) -> DataFrame:
    """Return each product's forecast and actual units for the two weeks from the cut-off.

    The model uses only lines from before the cut-off. Sales in the preceding two weeks are
    included as a naive baseline.
    """
    return demand.forecast(open_layers(spark, data_dir).silver(ORDERS), cut_off)


def customer_segments(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend.

    The clusters are deterministic, but their ids are arbitrary.
    """
    return segments.segment_customers(customer_value(spark, data_dir, run_date))


def _score_descriptions(layers: Layers, extract: Extract) -> DataFrame:
    return notes.classify(extract.table("description_reviews"), layers.bronze(PRODUCTS))


def _propose_resolutions(layers: Layers, extract: Extract) -> DataFrame:
    note_scores = _score_descriptions(layers, extract)
    return catalogue.resolve_conflicts(
        layers.silver(PRODUCTS), layers.dimension(PRODUCT), note_scores
    )
