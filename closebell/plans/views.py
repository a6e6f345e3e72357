"""SQL interface that exposes the warehouse tables and five analytical views as temp views."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from closebell.operators import indicators
from closebell.operators.star import Star, price_panel
from closebell.schemas import STAR_TABLE_SCHEMAS

# Maps each view name to its builder function and the measure column that ``check_views`` aggregates.
VIEWS = {
    "vw_moving_averages": (indicators.moving_averages, "ma_50"),
    "vw_daily_returns": (indicators.daily_returns, "daily_return_pct"),
    "vw_volatility": (indicators.rolling_volatility, "volatility_30d"),
    "vw_sector_performance": (indicators.sector_performance, "avg_daily_return_pct"),
    "vw_volume_anomaly": (indicators.volume_anomaly, "volume_ratio"),
}
_PER_STOCK_VIEWS = [name for name in VIEWS if name != "vw_sector_performance"]

_VIEW_CHECK_SQL = """
    SELECT '{view}' AS view_name, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
           count({measure}) AS measure_count, round(sum(abs({measure})), 4) AS measure_abs_sum
    FROM {view}
"""


def register_views(star: Star) -> None:
    """Create or replace temp views for the three tables and the ``VIEWS``. No data is materialized.

    The views use the same file listing as ``star``, so register them again after a load.
    """
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)
    _define_views(star, VIEWS)


def run_query(
    spark: SparkSession,
    sql: str,
    params: Mapping[str, Any] | Sequence[Any] = (),
    ticker: str | None = None,
) -> DataFrame:
    """Run a parameterized query. ``params`` are bound to ``:name`` or ``?`` markers as values, never as SQL.

    If ``ticker`` is set, the per-stock views are restricted to that stock for this statement only, and the filter
    is pushed down to the fact scan. A filter in the SQL can't do that, since the fact table has no ticker column.
    """
    bind_params = dict(params) if isinstance(params, Mapping) else list(params)
    if ticker is None:
        return spark.sql(sql, args=bind_params)
    star = Star(**{name: spark.table(name) for name in STAR_TABLE_SCHEMAS})
    referenced_views = [name for name in _PER_STOCK_VIEWS if name in sql.lower()]
    try:
        _define_views(star.only(ticker), referenced_views)
        return spark.sql(sql, args=bind_params)
    finally:
        _define_views(star, referenced_views)


def check_views(spark: SparkSession) -> DataFrame:
    """Return each registered view's row count, date range, and the count and absolute sum of one measure."""
    check_queries = (
        _VIEW_CHECK_SQL.format(view=view, measure=measure)
        for view, (_, measure) in VIEWS.items()
    )
    return run_query(spark, "UNION ALL".join(check_queries))


def _define_views(star: Star, view_names: Iterable[str]) -> None:
    panel_df = price_panel(star)
    for name in view_names:
        build_view, _ = VIEWS[name]
        build_view(panel_df).createOrReplaceTempView(name)
