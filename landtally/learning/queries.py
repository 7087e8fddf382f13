"""Queries that run the machine learning models on the model output in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from landtally.learning import emulator, families, plausibility, price_response
from landtally.sources.tables import read_facts


def carbon_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly emissions fall with the carbon price, per pathway, region and year."""
    return price_response.carbon_price_response(read_facts(spark, data_dir))


def cluster_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runs into four clusters by their 2050 world results, to select typical scenarios."""
    return families.cluster_runs(read_facts(spark, data_dir))


def emission_emulator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict emissions for runs whose ID ends in 0 or 5, using an emulator trained on the rest."""
    is_held_out = substring("allrun", -1, 1).isin("0", "5")
    return emulator.predict_held_out(read_facts(spark, data_dir), is_held_out)


def implausible_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by how far their results deviate from the usual correlations between indicators."""
    return plausibility.implausible_runs(read_facts(spark, data_dir))
