"""The four report pages. Each page is a set of named, lazily computed DataFrames."""

from dataclasses import dataclass, field, replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions import labels
from closebell.operators import (
    market_reports,
    sector_reports,
    series,
    stock_reports,
    volume_reports,
)
from closebell.operators.star import Star, price_panel
from closebell.scratch import materialize


@dataclass(frozen=True)
class Page:
    """Base class for a report over a star schema, with one method per section."""

    SECTIONS: ClassVar[tuple[str, ...]]
    star: Star

    def sections(self) -> dict[str, DataFrame]:
        """Return each section's DataFrame by name, in display order."""
        return {name: getattr(self, name)() for name in self.SECTIONS}

    def _panel(self, ticker: str | None = None) -> DataFrame:
        return price_panel(self.star.only(ticker))


@dataclass(frozen=True)
class Overview(Page):
    """Market summary page."""

    SECTIONS = ("headline", "sector_returns", "stocks")

    def headline(self) -> DataFrame:
        """Return the stock count, sector count and date range."""
        date_range = labels.date_range_label(F.col("first_date"), F.col("last_date"))
        return market_reports.market_kpis(self.star).withColumn(
            "date_range", date_range
        )

    def sector_returns(self) -> DataFrame:
        """Compute the mean total return per sector, in descending order."""
        returns_df = market_reports.sector_returns(
            market_reports.total_returns(self.star)
        )
        return returns_df.withColumn(
            "label", labels.percent_label(F.col("avg_return_pct"))
        )

    def stocks(self) -> DataFrame:
        """Compare each stock's total return with its sector's, highest return first."""
        return market_reports.stocks_against_sectors(
            market_reports.total_returns(self.star)
        )


@dataclass(frozen=True)
class StockDetail(Page):
    """Detail page for one stock, or for all stocks if ``ticker`` is None."""

    SECTIONS = ("directory", "indicators", "histogram")
    ticker: str | None = None

    def directory(self) -> DataFrame:
        """Return all selectable stocks with their display labels."""
        return stock_reports.stock_directory(self.star.dim_stock)

    def indicators(self) -> DataFrame:
        """Compute the close, moving averages, return and volatility for each bar."""
        return stock_reports.stock_indicators(self._panel(self.ticker))

    def histogram(self) -> DataFrame:
        """Compute a histogram of daily returns."""
        return stock_reports.return_histogram(self._panel(self.ticker))


@dataclass(frozen=True)
class SectorCompare(Page):
    """Sector comparison page."""

    SECTIONS = ("index", "volatility")

    def index(self) -> DataFrame:
        """Compute each sector's mean close, rebased to 100."""
        return sector_reports.sector_index(self._panel())

    def volatility(self) -> DataFrame:
        """Compute the mean annualised volatility per sector, in descending order."""
        return sector_reports.sector_volatility(self._panel())


@dataclass(frozen=True)
class VolumeAnomaly(Page):
    """Market-wide volume anomaly page. ``ticker`` filters only the detail section."""

    SECTIONS = ("headline", "counts", "timeline", "tickers", "detail")
    ticker: str | None = None
    spikes_only: bool = True
    stored_profile: DataFrame | None = field(default=None, repr=False, compare=False)

    def sections(self) -> dict[str, DataFrame]:
        """Return all five sections, materializing the volume profile so its window is computed only once."""
        profile_df = (
            self._profile().filter("is_volume_spike")
            if self.spikes_only
            else self._profile()
        )
        columns = (
            "date",
            "ticker",
            "sector_name",
            "volume",
            "avg_volume_20d",
            "volume_ratio",
            "is_volume_spike",
        )
        return Page.sections(
            replace(
                self,
                stored_profile=materialize(
                    profile_df.select(*columns), "volume-profile"
                ),
            )
        )

    def headline(self) -> DataFrame:
        """Return the number of anomaly days, the number of affected stocks and the mean volume ratio."""
        kpis_df = volume_reports.anomaly_kpis(self._profile(), [self.spikes_only]).drop(
            "spikes_only"
        )
        return kpis_df.withColumn(
            "ratio_label", labels.ratio_label(F.col("avg_volume_ratio"))
        )

    def counts(self) -> DataFrame:
        """Count the anomaly days per stock, in descending order."""
        return volume_reports.anomaly_counts(self._profile(), [self.spikes_only]).drop(
            "spikes_only"
        )

    def timeline(self) -> DataFrame:
        """Return all anomaly days, most recent first."""
        return volume_reports.anomaly_timeline(self._profile(), self.spikes_only)

    def tickers(self) -> DataFrame:
        """Return the sorted list of affected tickers available for selection."""
        return volume_reports.anomaly_tickers(self._profile(), self.spikes_only)

    def detail(self) -> DataFrame:
        """Return the anomaly timeline for the selected ticker."""
        return volume_reports.anomaly_timeline(
            self._profile(self.ticker), self.spikes_only
        )

    def _profile(self, ticker: str | None = None) -> DataFrame:
        if self.stored_profile is None:
            return series.with_volume_profile(self._panel(ticker))
        return (
            self.stored_profile
            if ticker is None
            else self.stored_profile.filter(F.col("ticker") == ticker)
        )


PAGES: dict[str, type[Page]] = {
    "overview": Overview,
    "stock_detail": StockDetail,
    "sector_compare": SectorCompare,
    "volume_anomaly": VolumeAnomaly,
}


def build_page(name: str, star: Star, **choices: object) -> Page:
    """Build the named page. ``choices`` holds page options such as ``ticker`` or ``spikes_only``."""
    if name not in PAGES:
        raise ValueError(f"there is no page {name!r}; choose from {', '.join(PAGES)}")
    return PAGES[name](star, **choices)
