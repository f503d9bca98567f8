"""Audit configuration: year, locations, thresholds and imputation weights."""

from dataclasses import dataclass

from cordon.schemas import monthly_file_name

AUDIT_YEAR = 2025
SERVICES = ("yellow", "green")
WEATHER_SITE = "central"
SEED = 42

# Locations where the toll applies.
TOLL_ZONE_IDS = (
    4,
    24,
    79,
    107,
    113,
    114,
    137,
    140,
    141,
    142,
    143,
    144,
    148,
    151,
    161,
    162,
    163,
    164,
    170,
    186,
    229,
    230,
    231,
    233,
    236,
    237,
    238,
    239,
    246,
    249,
    261,
    262,
    263,
)

# Locations on the toll-zone border, monitored for riders who exit early to avoid the toll.
BORDER_IDS = (142, 143, 238, 239)


@dataclass(frozen=True)
class FraudLimits:
    """Fraud detection thresholds. Bounds are inclusive, so a trip exactly at a threshold is not flagged."""

    max_speed_mph: float = 65
    min_duration_minutes: float = 1
    max_fare: float = 1000


@dataclass(frozen=True)
class Donor:
    """A prior year from which ``fraction`` of the same month's trips are sampled to impute a missing month."""

    years_back: int
    fraction: float


# Impute a missing month from a 30% sample of the same month two years earlier and a 70% sample from one year earlier.
IMPUTATION_SOURCES = (
    Donor(years_back=2, fraction=0.3),
    Donor(years_back=1, fraction=0.7),
)


@dataclass(frozen=True)
class Comparison:
    """A range of calendar months to compare between a pre-toll year and a year with the toll in effect."""

    before: int = AUDIT_YEAR - 1
    after: int = AUDIT_YEAR
    first_month: int = 1
    last_month: int = 3

    @property
    def years(self) -> tuple[int, int]:
        return self.before, self.after


@dataclass(frozen=True)
class AuditSettings:
    """Configuration for an audit run.

    ``extra_years`` are loaded in addition to the audit year. They provide the baseline for year-over-year reports,
    and are also included in all other reports.
    """

    year: int = AUDIT_YEAR
    extra_years: tuple[int, ...] = ()
    services: tuple[str, ...] = SERVICES
    limits: FraudLimits = FraudLimits()
    toll_zone_ids: tuple[int, ...] = TOLL_ZONE_IDS
    border_ids: tuple[int, ...] = BORDER_IDS
    top_locations: int = 3
    imputed_service: str = "yellow"
    imputed_month: int = 12
    donors: tuple[Donor, ...] = IMPUTATION_SOURCES
    weather_site: str = WEATHER_SITE
    seed: int = SEED

    @property
    def loaded_years(self) -> list[int]:
        return sorted({self.year, *self.extra_years})

    @property
    def comparison(self) -> Comparison:
        return Comparison(before=self.year - 1, after=self.year)

    @property
    def imputed_file(self) -> str:
        return monthly_file_name(self.imputed_service, self.year, self.imputed_month)

    @property
    def expected_files(self) -> dict[str, tuple[str, int, int]]:
        """Mapping from file name to ``(service, year, month)`` for the audit year and the donor months."""
        periods = [(self.year, month) for month in range(1, 13)]
        periods += [
            (self.donor_year(donor), self.imputed_month) for donor in self.donors
        ]
        return {
            monthly_file_name(service, *period): (service, *period)
            for service in self.services
            for period in periods
        }

    def donor_year(self, donor: Donor) -> int:
        return self.year - donor.years_back
