"""Settings that control how incidents are filtered and counted. The defaults reproduce the published figures."""

from __future__ import annotations

from dataclasses import dataclass, replace

from curbline.functions.calendar import YearRange
from curbline.functions.offenses import OffenseRules
from curbline.functions.projection import UtmZone

# Maps each basis to the fact column summed as "gun-possession arrests" in segment summaries and time series.
GUN_ARREST_BASES = {"any_gun": "gun_arrests", "possession": "gun_poss_arrests"}
TIE_POLICIES = ("all", "first")


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all analyses and jobs.

    Attributes:
        years: Calendar years to include. The first is also the baseline year for the headline figures.
        rules: Classification rules used to derive the offense flags.
        zone: Map projection in which distances are measured.
        failed_geocodes: Placeholder eastings, in metres, that the geocoder returns for unresolved addresses.
        ties: "all" counts an incident on every street tied for nearest, "first" only on the one with the lowest ID.
        gun_arrest_basis: "any_gun" counts arrests for every gun offense as gun-possession arrests, as the
            published series do, so their rate can exceed 100%. "possession" counts possession offenses only.
    """

    years: YearRange = YearRange(2014, 2026)
    rules: OffenseRules = OffenseRules()
    zone: UtmZone = UtmZone(16)
    failed_geocodes: tuple[float, ...] = (80803.16843219422,)
    ties: str = "all"
    gun_arrest_basis: str = "any_gun"

    def __post_init__(self) -> None:
        if self.ties not in TIE_POLICIES:
            raise ValueError(f"ties must be one of {TIE_POLICIES}, not {self.ties!r}")
        if self.gun_arrest_basis not in GUN_ARREST_BASES:
            valid_bases = tuple(GUN_ARREST_BASES)
            raise ValueError(
                f"gun_arrest_basis must be one of {valid_bases}, not {self.gun_arrest_basis!r}"
            )

    def through(self, last_year: int) -> Settings:
        """Return a copy of these settings with the year range ending at `last_year`."""
        return replace(self, years=YearRange(self.years.first, last_year))

    @property
    def gun_arrest_column(self) -> str:
        return GUN_ARREST_BASES[self.gun_arrest_basis]


DEFAULT_SETTINGS = Settings()
