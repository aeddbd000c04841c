"""The dashboard refresh as one job.

The dashboard shows the newest stored day: it offers the countries and
devices of that day as filter choices, applies the chosen slice, and draws
four KPIs and six charts from the slice.  Every section is an ordinary
report over the same lazily filtered frame; the newest-day filter prunes the
lake to one day's directories before anything is read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators import reports as R
from vidlake.sources.tables import read_metrics_archive


def dashboard_sections(metrics: DataFrame, country: str | None = None, device: str | None = None) -> dict[str, DataFrame]:
    latest = R.latest_day(metrics)
    sliced = R.filter_metrics(latest, country, device)
    return {
        "has_data": R.has_data(latest),
        "filter_options": R.filter_options(latest),
        "kpis": R.kpis(sliced),
        "detail": sliced,
        "views_by_country": R.views_by_country(sliced),
        "views_by_device": R.views_by_device(sliced),
        "top_movies": R.top_movies(sliced),
        "rating_histogram": R.rating_histogram(sliced),
        "watchlist_vs_rating": R.watchlist_vs_rating(sliced),
        "country_engagement": R.country_engagement(sliced),
    }


def dashboard_report(metrics: DataFrame, country: str | None = None, device: str | None = None) -> DataFrame:
    """All sections as one frame of (section, row) with each row as JSON."""
    parts = [
        df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in dashboard_sections(metrics, country, device).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The default view: newest day, no slice chosen."""
    return dashboard_report(read_metrics_archive(spark, root))
