"""Immutable per-shop configuration.

Settings become literals in the query plans. The defaults describe a fictional bilingual
second-hand bookshop; override them in code with ``dataclasses.replace`` or from a TOML file with
:func:`load_settings`.
"""

from __future__ import annotations

import tomllib
from calendar import monthrange
from dataclasses import dataclass, is_dataclass
from datetime import date, timedelta
from typing import Any, get_args, get_origin, get_type_hints


@dataclass(frozen=True)
class LengthRange:
    """An inclusive range of valid text lengths, in code points."""

    shortest: int
    longest: int


@dataclass(frozen=True)
class Language:
    """Settings for one of the shop's languages.

    ``long_suffix`` falls back to the shop's ``short_suffix``. ``description_prefix`` and
    ``description_infix`` fall back to those of the default language.
    """

    code: str
    cms_id: int
    name: str
    home_name: str
    long_suffix: str | None = None
    description_prefix: str | None = None
    description_infix: str | None = None
    keywords: tuple[str, ...] = ()
    calls_to_action: tuple[str, ...] = ()


SPANISH = Language(
    code="es",
    cms_id=1,
    name="Spanish",
    home_name="Inicio",
    long_suffix=" - Example Book House, Librería de Ocasión en Tarragona",
    description_prefix="Descubre nuestros ejemplares de ",
    description_infix=" con entrega en tu casa",
    keywords=(
        "libros de ocasión",
        "libros usados",
        "primeras ediciones",
        "descatalogados",
    ),
    calls_to_action=("explora el catálogo", "pídelo hoy", "recíbelo en casa"),
)
CATALAN = Language(
    code="ca",
    cms_id=2,
    name="Catalan",
    home_name="Inici",
    long_suffix=" - Example Book House, Llibreria de Vell de la Garrotxa",
    description_prefix="Consulta els bons llibres de ",
    description_infix=" amb entrega a domicili",
    keywords=(
        "llibres d'ocasió",
        "llibres usats",
        "primeres edicions",
        "descatalogats",
    ),
    calls_to_action=("explora el catàleg", "demana'l avui", "rep-lo a casa"),
)


@dataclass(frozen=True)
class Shop:
    """Site and brand settings, including the rules for titles and descriptions."""

    name: str = "Example Book House"
    base_url: str = "https://shop.example"
    business: str = "an online shop for used and out-of-print books"
    currency: str = "EUR"
    # The first language is the default.
    languages: tuple[Language, ...] = (SPANISH, CATALAN)
    short_suffix: str = " - Example Book House"
    place_prefix: str = "Literatura de "
    title_length: LengthRange = LengthRange(30, 60)
    description_length: LengthRange = LengthRange(70, 155)
    category_menu_id: str = "menu-catalogo"
    # Empty if the site has no place menu.
    place_menu_id: str = "menu-geo"
    # Skip menu links containing any of these; they point to the full catalog rather than a category.
    menu_skip_patterns: tuple[str, ...] = ("catalogo", "cataleg")
    blog_marker: str = "/blog/"
    # The page type whose titles and descriptions are generated by an LLM.
    generated_page_type: str = "category"
    brand_in_description: bool = False
    # Parse /content/8-slug as content page 8 instead of category 8.
    content_first: bool = False
    # Exclude proposals that fail validation from publishing.
    publish_valid_only: bool = False

    @property
    def default_language(self) -> Language:
        return self.languages[0]

    @property
    def language_codes(self) -> list[str]:
        return [language.code for language in self.languages]

    @property
    def home_urls(self) -> list[str]:
        return [f"{self.base_url}/{code}/" for code in self.language_codes]


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates."""

    first: date
    last: date

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(date(year, month, 1), date(year, month, monthrange(year, month)[1]))

    @classmethod
    def ending(cls, end_date: date, days: int) -> Period:
        return cls(end_date - timedelta(days=days - 1), end_date)

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def previous(self) -> Period:
        """Return the period of the same length that ends the day before this one starts."""
        return Period.ending(self.first - timedelta(days=1), self.days)

    def with_previous(self) -> Period:
        return Period(self.previous().first, self.last)


@dataclass(frozen=True)
class Calendar:
    """Reporting dates and periods. No job reads the system clock, so reports are reproducible."""

    report_date: date = date(2026, 5, 31)
    period_days: int = 28
    search_lag_days: int = 3
    url_baseline: Period = Period.month(2026, 4)
    # The last stable month before the new metadata went live.
    stable_month: Period = Period.month(2026, 3)
    # Excluded from trends and baselines because bot traffic inflated it.
    spoiled: Period = Period.month(2026, 2)
    spike: Period = Period(date(2026, 2, 11), date(2026, 2, 20))
    field_vitals: Period = Period(date(2026, 4, 13), date(2026, 5, 10))
    checkouts_scored_from: date = date(2026, 4, 1)

    @property
    def current(self) -> Period:
        """The period that ends on the report date."""
        return Period.ending(self.report_date, self.period_days)

    @property
    def current_search(self) -> Period:
        """The current period, excluding the trailing days that the search engine has not reported yet."""
        return Period(
            self.current.first, self.report_date - timedelta(days=self.search_lag_days)
        )


@dataclass(frozen=True)
class SessionRules:
    """Sessionization rules and engagement thresholds."""

    gap_seconds: int = 30 * 60
    engaged_after_seconds: int = 10
    engaged_page_views: int = 2
    conversion_event: str = "purchase"
    # Streaming jobs drop events that arrive more than this many hours late.
    max_delay_hours: int = 72


# Spain, the United States and Latin America.
EXPECTED_COUNTRIES = tuple(
    "ES US AR BO BR CL CO CR CU DO EC GT HN MX NI PA PE PR PY SV UY VE".split()
)


@dataclass(frozen=True)
class BotProfile:
    """Attributes that identify known bot traffic."""

    traffic_source: str = "(direct)"
    device: str = "desktop"
    browser: str = "Chrome"
    usual_markets: tuple[str, ...] = EXPECTED_COUNTRIES
    max_duration_seconds: float = 1.0
    # Alert when an hour has at least alert_visits suspect first visits and their share exceeds alert_share.
    alert_visits: int = 5
    alert_share: float = 0.5


@dataclass(frozen=True)
class VitalThreshold:
    """Rating thresholds for one page speed metric, and whether each is inclusive."""

    metric: str
    good: float
    poor: float
    good_inclusive: bool = True
    poor_inclusive: bool = False
    core: bool = False


# The published Web Vitals thresholds, in milliseconds except for the unitless CLS.
WEB_VITALS = (
    VitalThreshold("LCP", 2500, 4000, good_inclusive=False, core=True),
    VitalThreshold("INP", 200, 500, core=True),
    VitalThreshold("CLS", 0.1, 0.25, core=True),
    VitalThreshold("FCP", 1800, 3000),
    VitalThreshold("TTFB", 800, 1800, good_inclusive=False),
)


@dataclass(frozen=True)
class LabThresholds:
    """Lab timing thresholds for one device. Desktop tests use a faster connection, so theirs are stricter."""

    device: str
    limits: tuple[VitalThreshold, ...]


# Conventional thresholds for synthetic tests. Metric names match the lab timing fields.
LAB_THRESHOLDS = (
    LabThresholds(
        "mobile",
        (
            VitalThreshold("fcp", 1800, 3000),
            VitalThreshold("lcp", 2500, 4000),
            VitalThreshold("tbt", 200, 600),
            VitalThreshold("cls", 0.1, 0.25),
            VitalThreshold("speed_index", 3400, 5800),
        ),
    ),
    LabThresholds(
        "desktop",
        (
            VitalThreshold("fcp", 900, 1600),
            VitalThreshold("lcp", 1200, 2400),
            VitalThreshold("tbt", 150, 350),
            VitalThreshold("cls", 0.1, 0.25),
            VitalThreshold("speed_index", 1300, 2300),
        ),
    ),
)


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for one shop."""

    shop: Shop = Shop()
    calendar: Calendar = Calendar()
    sessions: SessionRules = SessionRules()
    bots: BotProfile = BotProfile()
    vitals: tuple[VitalThreshold, ...] = WEB_VITALS
    lab: tuple[LabThresholds, ...] = LAB_THRESHOLDS


DEFAULT_SETTINGS = Settings()


def load_settings(path: str) -> Settings:
    """Read settings from a TOML file whose tables and keys mirror :class:`Settings`."""
    with open(path, "rb") as file:
        return _convert_value(tomllib.load(file), Settings)


def _convert_value(value: Any, target_type: Any) -> Any:
    if is_dataclass(target_type):
        field_types = get_type_hints(target_type)
        if unknown_keys := sorted(set(value) - set(field_types)):
            raise ValueError(
                f"{target_type.__name__} has no setting named {', '.join(unknown_keys)}"
            )
        return target_type(
            **{
                name: _convert_value(item, field_types[name])
                for name, item in value.items()
            }
        )
    if get_origin(target_type) is tuple:
        return tuple(_convert_value(item, get_args(target_type)[0]) for item in value)
    return value
