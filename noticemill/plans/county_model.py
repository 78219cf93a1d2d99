"""A back-off model that predicts county codes from physical addresses.

Training finds the most frequent county for each address feature value. Prediction uses the most
specific feature that meets its minimum count. Both operate on distinct locations, so member rows
are only used to compute the counts and to join the predictions back.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, upper

from noticemill.functions.text import trim_or_empty
from noticemill.operators.skew import HotKeys
from noticemill.plans.enrollment import filter_mailing_source
from noticemill.plans.keys import MEMBER_KEY
from noticemill.plans.locations import IS_PHYSICAL, member_county, get_latest_addresses
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources

LOCATION_COLUMNS = ["zip5", "town", "state"]

# Hold out one in five labelled members as a test set for measuring accuracy.
HOLDOUT_MODULUS = 5


class LocationFeature(NamedTuple):
    """A SQL expression over the location columns (null if not applicable) and the minimum count per county."""

    value: str
    min_votes: int = 1


# Ordered from most to least specific. The last feature is constant, so every location gets a prediction.
LOCATION_FEATURES = (
    LocationFeature("nullif(zip5, '') || '|' || nullif(town, '')", min_votes=3),
    LocationFeature("nullif(zip5, '')"),
    LocationFeature("nullif(town, '') || '|' || state"),
    LocationFeature("nullif(left(zip5, 3), '')"),
    LocationFeature("nullif(town, '')"),
    LocationFeature("nullif(state, '')"),
    LocationFeature("''"),
)


def _explode_features(locations: DataFrame) -> DataFrame:
    feature_structs = ", ".join(
        f"named_struct('level', {level}, 'clue', {feature.value}, 'min_votes', {feature.min_votes})"
        for level, feature in enumerate(LOCATION_FEATURES)
    )
    return locations.selectExpr("*", f"inline(array({feature_structs}))").filter(
        "clue IS NOT NULL"
    )


def fit(examples: DataFrame) -> DataFrame:
    """Find the most frequent ``known_scc`` per ``level`` and ``clue``, breaking ties by the smallest code."""
    location_counts = examples.groupBy(*LOCATION_COLUMNS, "known_scc").count()
    return (
        _explode_features(location_counts)
        .groupBy("level", "clue", "min_votes", "known_scc")
        .agg(expr("sum(count) AS votes"))
        .filter("votes >= min_votes")
        .groupBy("level", "clue")
        .agg(expr("min_by(known_scc, struct(-votes, known_scc)) AS suggested_scc"))
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``suggested_scc`` to ``examples``, which must contain the member key and the location columns."""
    predictions = (
        _explode_features(examples.select(*LOCATION_COLUMNS).distinct())
        .join(model, ["level", "clue"])
        .groupBy(*LOCATION_COLUMNS)
        .agg(expr("min_by(suggested_scc, level) AS suggested_scc"))
    )
    return HotKeys(examples, LOCATION_COLUMNS).left_join(
        examples, MEMBER_KEY, predictions
    )


def county_suggestion_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a county from the physical address, for members not mailed because of a missing or unknown code.

    ``data_split`` is 'train', 'test' or 'unlabelled'. Every row gets a suggestion, so comparing it
    with ``known_scc`` on the 'test' rows gives the model's accuracy.
    """
    sources = Sources(spark, source)
    physical_addresses = filter_mailing_source(
        get_latest_addresses(sources["addresses"].filter(IS_PHYSICAL), settings),
        settings,
    )
    locations = physical_addresses.select(
        MEMBER_KEY,
        expr("coalesce(left(full_zip, 5), '') AS zip5"),
        upper(trim_or_empty("city")).alias("town"),
        upper(trim_or_empty("state_code")).alias("state"),
    )
    known_counties = sources["county_codes"].selectExpr(
        "scc_code", "scc_code AS known_scc"
    )
    split_expr = f"""
        CASE WHEN known_scc IS NULL THEN 'unlabelled'
             WHEN {MEMBER_KEY} % {HOLDOUT_MODULUS} = 0 THEN 'test'
             ELSE 'train' END AS data_split"""
    labelled = (
        member_county(spark, source, settings)
        .join(locations, MEMBER_KEY)
        .join(known_counties, "scc_code", "left")
    )
    examples = Workspace(spark).save(
        "county_examples",
        labelled.selectExpr(MEMBER_KEY, split_expr, "known_scc", *LOCATION_COLUMNS),
    )
    model = fit(examples.filter("data_split = 'train'"))
    return predict(model, examples).select(
        MEMBER_KEY, "data_split", "known_scc", "suggested_scc"
    )
