"""Dashboard views over the warehouse tables written by a refresh."""

from pyspark.sql import DataFrame

from placard.dashboard import views
from placard.grades.store import LATEST_GRADE
from placard.sources.warehouse import Warehouse


class Dashboard:
    """Serves each panel from a single warehouse table. See ``views`` for what each method returns."""

    def __init__(self, warehouse: Warehouse):
        self._read = warehouse.read

    def map_markers(self, boro: str, cuisine: str) -> DataFrame:
        return views.map_markers(self._read(LATEST_GRADE), boro, cuisine)

    def cuisine_top_violations(self, cuisine: str = views.ALL) -> DataFrame:
        return views.cuisine_top_violations(
            self._read("cuisine_violation_rank"), cuisine
        )

    def violation_year_trend(self, code: str) -> DataFrame:
        return views.violation_year_trend(self._read("violations_per_year"), code)

    def violation_season_trend(self, code: str) -> DataFrame:
        return views.violation_season_trend(self._read("violations_per_season"), code)

    def boro_violation_share(self, boro: str | None = None) -> DataFrame:
        return views.boro_violation_share(self._read("top_violations_per_boro"), boro)

    def chain_profile(self, dba: str) -> DataFrame:
        return views.chain_profile(self._read("chain_violations"), dba)

    def violation_description(self, code: str | None = None) -> DataFrame:
        return views.violation_description(self._read(LATEST_GRADE), code)

    def choices(self) -> DataFrame:
        summary_tables = (
            "cuisine_violation_rank",
            "violations_per_year",
            "top_violations_per_boro",
            "chain_violations",
        )
        return views.dashboard_choices(
            self._read(LATEST_GRADE), *map(self._read, summary_tables)
        )
