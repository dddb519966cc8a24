"""Predict whether a page will have changed at its next capture, for recrawl scheduling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_like, when

from crawlframe.functions.fields import capture_epoch_seconds
from crawlframe.learning.training import feature_vector, with_probability
from crawlframe.reports.history import get_observations
from crawlframe.scaling.scratch import materialize
from crawlframe.scaling.timelines import preceding, with_running_aggregates

TEST_FROM = "2023"

_SECONDS_PER_YEAR = 365.25 * 86_400
_HOMEPAGE_PATTERN = r"\A[^/]*//[^/]*/?\z"
_STATIC_FILE_PATTERN = (
    r"(?i)\.(?:css|gif|ico|jpe?g|js|mp3|mp4|pdf|png|svg|zip)(?:[?#]|\z)"
)


def page_change_forecast(captures: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """Predict a ``change_score`` for every revisit of a URL, training on revisits before ``test_from``.

    A row's features use only its URL, its date and strictly earlier observations of that URL.
    """
    interval_years = (
        capture_epoch_seconds() - capture_epoch_seconds("previous.date")
    ) / _SECONDS_PER_YEAR
    revisits = get_observations(captures).filter("previous IS NOT NULL")
    revisits = revisits.select(
        "url",
        "date",
        expr("digest != previous.digest AS changed"),
        interval_years.alias("wait"),
    )
    histories = with_running_aggregates(
        materialize(revisits),
        visits=preceding("sum", "1"),
        changes=preceding("sum", "int(changed)"),
        watched=preceding("sum", "wait"),
        last_visit=preceding("max", "struct(date, changed)"),
    )
    features = feature_vector(
        "ln((changes + 1) / (visits - changes + 1))",
        "1 - exp(-wait * (changes + 0.5D) / (watched + 0.5D))",
        "CASE WHEN last_visit.changed THEN 1 WHEN NOT last_visit.changed THEN -1 ELSE 0 END",
        "log1p(wait)",
        regexp_like("url", lit(_HOMEPAGE_PATTERN)),
        regexp_like("url", lit(_STATIC_FILE_PATTERN)),
    )
    split = when(col("date") < test_from, "train").otherwise("test")
    examples = histories.select(
        "url", "date", split.alias("split"), "changed", features.alias("features")
    )
    scored = with_probability(
        examples, ["url", "date"], "changed", "change_score", penalty=0.0001
    )
    return scored.select("url", "date", "split", "changed", "change_score")
